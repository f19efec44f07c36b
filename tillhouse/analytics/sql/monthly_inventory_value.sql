-- The stock of each category at the start of every month.
WITH in_force AS (
    SELECT *
    FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH) moments (moment)
    JOIN dim_products ON effective_date <= moment AND coalesce(expiration_date > moment, true)
    QUALIFY row_number() OVER (PARTITION BY moment, product_id ORDER BY effective_date DESC, product_key DESC) = 1
)
SELECT moment::DATE AS snapshot_date, coalesce(category, 'Unknown') AS category, count(*) AS products,
    coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units,
    coalesce(sum(stock_quantity * cost_price), 0)::DECIMAL(18,2) AS cost_value,
    coalesce(sum(stock_quantity * unit_price), 0)::DECIMAL(18,2) AS sales_value,
    count(*) FILTER (stock_quantity <= 0) AS stockouts
FROM in_force
GROUP BY 1, 2
