-- Sales, units, revenue and profit by category at five grains.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
priced AS (
    SELECT f.*, coalesce(p.category, 'Unknown') AS category, coalesce(f.quantity * p.cost_price, 0) AS cost,
        coalesce(f.net_amount, 0) - cost AS profit
    FROM dated f LEFT JOIN dim_products p USING (product_key)
),
periods AS (
    SELECT *, date_trunc(time_grain, sale_day)::DATE AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS time_grain FROM priced)
)
SELECT time_grain, period_start, category,
    CASE time_grain WHEN 'day' THEN strftime(period_start, '%Y-%m-%d')
        WHEN 'week' THEN strftime(period_start, '%G-W%V') WHEN 'month' THEN strftime(period_start, '%Y-%m')
        WHEN 'quarter' THEN year(period_start) || '-Q' || quarter(period_start)
        ELSE strftime(period_start, '%Y') END AS period_label,
    count(DISTINCT sale_id) AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
    coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS net_revenue, sum(profit)::DECIMAL(18,2) AS gross_profit,
    coalesce((100 * gross_profit / nullif(net_revenue, 0))::DECIMAL(30,10)::DECIMAL(18,2), 0) AS gross_margin_pct
FROM periods
GROUP BY time_grain, period_start, category
