-- Totals and mean period margin of each category, at each grain.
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
),
margins AS (
    SELECT time_grain, period_start, category, count(*) AS sales, sum(quantity) AS units,
        coalesce(sum(net_amount), 0) AS net_revenue, sum(profit) AS gross_profit,
        coalesce((100 * gross_profit / nullif(net_revenue, 0))::DECIMAL(30,10)::DECIMAL(18,2), 0) AS gross_margin_pct
    FROM periods
    GROUP BY time_grain, period_start, category
)
SELECT time_grain, category, sum(sales)::BIGINT AS total_sales,
    coalesce(sum(units), 0)::BIGINT AS total_units_sold, sum(net_revenue)::DECIMAL(18,2) AS net_revenue,
    sum(gross_profit)::DECIMAL(18,2) AS gross_profit, avg(gross_margin_pct) AS gross_margin_pct
FROM margins
GROUP BY time_grain, category
