-- The 150 products with the least stock.
WITH stock AS (
    SELECT product_key, product_id, product_name, category, brand, stock_quantity, unit_price, cost_price,
        (stock_quantity * cost_price)::DECIMAL(18,2) AS inventory_cost_value,
        (stock_quantity * unit_price)::DECIMAL(18,2) AS inventory_sales_value,
        CASE WHEN stock_quantity <= 0 THEN 'stockout' WHEN stock_quantity <= 10 THEN 'critical'
            WHEN stock_quantity <= 50 THEN 'low' WHEN stock_quantity <= 200 THEN 'healthy'
            ELSE 'high' END AS stock_risk_band
    FROM dim_products
    WHERE is_current
)
SELECT product_key, (row_number() OVER scarcity)::INT AS position, product_id, product_name, category,
    stock_quantity, stock_risk_band, inventory_cost_value, inventory_sales_value
FROM stock
WINDOW scarcity AS (ORDER BY stock_quantity NULLS LAST, inventory_cost_value DESC NULLS FIRST, product_key)
QUALIFY position <= 150
