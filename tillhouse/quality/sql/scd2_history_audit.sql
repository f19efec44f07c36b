-- Ids whose version history is damaged.
WITH histories (table_name, business_id, version_key, starts, ends, is_current) AS (
    SELECT 'dim_customers', customer_id, customer_key, effective_date, expiration_date, is_current FROM dim_customers
    UNION ALL
    SELECT 'dim_products', product_id, product_key, effective_date, expiration_date, is_current FROM dim_products
)
SELECT table_name, business_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    count(*) FILTER (ends < next_starts) AS gap_count,
    count(*) FILTER (coalesce(ends, 'infinity') > next_starts) AS overlap_count
FROM (
    SELECT *, lead(starts) OVER (PARTITION BY table_name, business_id ORDER BY starts, version_key) AS next_starts
    FROM histories
)
GROUP BY table_name, business_id
HAVING current_versions != 1 OR gap_count > 0 OR overlap_count > 0
