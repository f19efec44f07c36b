-- Value and risk band of the current stock.
SELECT product_key, product_id, product_name, category, brand, stock_quantity, unit_price, cost_price,
    (stock_quantity * cost_price)::DECIMAL(18,2) AS inventory_cost_value,
    (stock_quantity * unit_price)::DECIMAL(18,2) AS inventory_sales_value,
    CASE WHEN stock_quantity <= 0 THEN 'stockout' WHEN stock_quantity <= 10 THEN 'critical'
        WHEN stock_quantity <= 50 THEN 'low' WHEN stock_quantity <= 200 THEN 'healthy'
        ELSE 'high' END AS stock_risk_band
FROM dim_products
WHERE is_current
