-- Orders, units and revenue of the current product versions.
SELECT product_id, product_name, category, brand, cost_price, profit_margin, stock_quantity, stock_status,
    count(DISTINCT sale_id) AS times_ordered, sum(quantity)::BIGINT AS total_units_sold,
    sum(net_amount)::DECIMAL(18,2) AS total_revenue, avg(f.unit_price) AS avg_selling_price
FROM fact_sales f JOIN dim_products USING (product_key)
WHERE is_current
GROUP BY ALL
