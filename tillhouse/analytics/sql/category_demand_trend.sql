-- Units and revenue per month and category.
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
)
SELECT period_month, category, coalesce(sum(quantity), 0)::BIGINT AS total_units,
    coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS net_revenue
FROM priced
GROUP BY period_month, category
