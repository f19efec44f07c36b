-- Revenue, cost and profit across all versions of a product.
WITH sold AS (
    SELECT f.*, product_id, quantity * cost_price AS cost FROM fact_sales f JOIN dim_products USING (product_key)
)
SELECT p.product_key, product_id, product_name, category, sub_category, brand,
    count(DISTINCT sale_id) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS net_revenue,
    coalesce(avg(sold.unit_price), 0)::DECIMAL(30,8)::DECIMAL(18,2) AS avg_selling_price,
    coalesce(sum(cost), 0)::DECIMAL(18,2) AS cogs, (net_revenue - cogs)::DECIMAL(18,2) AS gross_profit,
    stock_quantity, stock_status
FROM dim_products p LEFT JOIN sold USING (product_id)
WHERE is_current
GROUP BY p.product_key, product_id, product_name, category, sub_category, brand, stock_quantity, stock_status
