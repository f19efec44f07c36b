-- Monthly sales, cost and profit of the current product versions, by sub-category.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
)
SELECT category, sub_category, year(period_month)::INT AS year, month(period_month)::INT AS month,
    monthname(period_month) AS month_name, count(DISTINCT sale_id) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold, sum(net_amount)::DECIMAL(18,2) AS net_sales,
    avg(net_amount) AS avg_order_value, sum(quantity * cost_price)::DECIMAL(18,2) AS total_cost,
    (net_sales - total_cost)::DECIMAL(18,2) AS gross_profit
FROM dated JOIN dim_products USING (product_key)
WHERE is_current
GROUP BY category, sub_category, period_month
