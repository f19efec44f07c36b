-- Monthly revenue, cost, profit and margin by category.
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
SELECT period_month, category, year(period_month)::INT AS year, month(period_month)::INT AS month,
    strftime(period_month, '%b') AS month_short, count(DISTINCT sale_id) AS total_orders,
    count(DISTINCT customer_key) AS unique_customers, coalesce(sum(quantity), 0)::BIGINT AS total_units,
    coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS net_revenue, sum(cost)::DECIMAL(18,2) AS cogs,
    sum(profit)::DECIMAL(18,2) AS gross_profit,
    coalesce((100 * gross_profit / nullif(net_revenue, 0))::DECIMAL(30,10)::DECIMAL(18,2), 0) AS gross_margin_pct
FROM priced
GROUP BY period_month, category
