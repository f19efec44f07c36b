-- Total revenue, sales, units and profit for four selections.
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
SELECT selection, coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS total_revenue,
    count(DISTINCT (time_grain, period_start, periods.category, sale_id)) FILTER (sale_id IS NOT NULL) AS total_sales,
    coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
    coalesce(sum(profit), 0)::DECIMAL(18,2) AS total_gross_profit
FROM (VALUES ('unfiltered'), ('month'), ('week_range'), ('quarter_category')) selections (selection)
LEFT JOIN periods ON CASE selection
    WHEN 'month' THEN time_grain = 'month'
    WHEN 'week_range' THEN time_grain = 'week' AND period_start BETWEEN '2025-01-01' AND '2025-06-30'
    WHEN 'quarter_category'
        THEN time_grain = 'quarter' AND period_start >= '2024-02-01' AND category = 'Electronics'
    ELSE true END
GROUP BY selection
