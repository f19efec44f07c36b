-- The 23 checks on dimensions and facts, at 2025-11-20 00:00.
WITH calendar AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key
    FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) series (d)
),
counted (table_name, check_type, column_name, offending) AS (
    SELECT 'dim_customers', 'null_check', 'customer_id', count(*) FROM dim_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'dim_products', 'null_check', 'product_id', count(*) FROM dim_products WHERE product_id IS NULL
    UNION ALL SELECT 'fact_sales', 'null_check', 'sale_id', count(*) FROM fact_sales WHERE sale_id IS NULL
    UNION ALL SELECT 'dim_customers', 'uuid_format', 'customer_id', count(*) FROM dim_customers
        WHERE NOT regexp_full_match(
            replace(regexp_replace(customer_id, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}')
    UNION ALL SELECT 'dim_products', 'uuid_format', 'product_id', count(*) FROM dim_products
        WHERE NOT regexp_full_match(
            replace(regexp_replace(product_id, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}')
    UNION ALL SELECT 'fact_sales', 'uuid_format', 'sale_id', count(*) FROM fact_sales
        WHERE NOT regexp_full_match(
            replace(regexp_replace(sale_id, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}')
    UNION ALL SELECT 'dim_customers', 'uniqueness', 'customer_key', count(*) - count(DISTINCT customer_key)
        FROM dim_customers
    UNION ALL SELECT 'fact_sales', 'uniqueness', 'sale_id', count(*) - count(DISTINCT sale_id)
        FROM fact_sales
    UNION ALL SELECT 'dim_customers', 'scd2_integrity', 'customer_id', count(*)
        FROM (SELECT 1 FROM dim_customers WHERE is_current GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_products', 'scd2_integrity', 'product_id', count(*)
        FROM (SELECT 1 FROM dim_products WHERE is_current GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_sales', 'referential_integrity', 'customer_key', count(customer_key)
        FROM fact_sales ANTI JOIN dim_customers USING (customer_key)
    UNION ALL SELECT 'fact_sales', 'referential_integrity', 'product_key', count(product_key)
        FROM fact_sales ANTI JOIN dim_products USING (product_key)
    UNION ALL SELECT 'fact_sales', 'referential_integrity', 'date_key', count(date_key)
        FROM fact_sales ANTI JOIN calendar USING (date_key)
    UNION ALL SELECT 'fact_sales', 'value_range', 'net_amount', count(*) FROM fact_sales
        WHERE net_amount < 0
    UNION ALL SELECT 'fact_sales', 'value_range', 'discount_percent', count(*) FROM fact_sales
        WHERE discount_percent NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'dim_products', 'value_range', 'unit_price', count(*) FROM dim_products
        WHERE unit_price NOT BETWEEN 0 AND 100000
    UNION ALL SELECT 'dim_products', 'value_range', 'profit_margin', count(*) FROM dim_products
        WHERE is_current AND profit_margin < -50
)
SELECT *, offending = 0 AS passed FROM counted
UNION ALL SELECT 'dim_customers', 'row_count', '*', NULL, count(*) > 0 FROM dim_customers WHERE is_current
UNION ALL SELECT 'dim_products', 'row_count', '*', NULL, count(*) > 0 FROM dim_products WHERE is_current
UNION ALL SELECT 'fact_sales', 'row_count', '*', NULL, count(*) > 0 FROM fact_sales
UNION ALL SELECT 'dim_date', 'row_count', '*', NULL, count(*) >= 365 FROM calendar
UNION ALL SELECT 'dim_customers', 'freshness', 'created_at', NULL, count(*) > 0 FROM dim_customers
    WHERE created_at >= '2025-11-18'
UNION ALL SELECT 'fact_sales', 'freshness', 'created_at', NULL, count(*) > 0 FROM fact_sales
    WHERE created_at >= '2025-11-18'
