-- Fingerprints of customer and product records, and what changed.
WITH fields AS (
    SELECT 'customers' AS entity, * FROM customer_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_ts))))
    UNION ALL
    SELECT 'products' AS entity, * FROM product_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_ts))))
),
hashed AS (
    SELECT entity, row_id, batch_ts, max(raw_value) FILTER (column_name IN ('customer_id', 'product_id')) AS own_id,
        md5(string_agg(coalesce(raw_value, ''), '|' ORDER BY column_name)) AS full_hash,
        md5(string_agg(coalesce(raw_value, ''), '|' ORDER BY column_name) FILTER (column_name IN (
            'first_name', 'last_name', 'email', 'phone', 'city', 'state',
            'product_name', 'category', 'brand', 'unit_price', 'cost_price'))) AS tracked_hash
    FROM fields
    WHERE column_name != 'row_hash'
    GROUP BY entity, row_id, batch_ts
)
SELECT entity, row_id, full_hash, tracked_hash,
    CASE WHEN own_id IS NULL OR row_number() OVER deliveries = 1 THEN 'new'
        WHEN tracked_hash != lag(tracked_hash) OVER deliveries THEN 'tracked'
        WHEN full_hash != lag(full_hash) OVER deliveries THEN 'untracked' ELSE 'same' END AS change_kind
FROM hashed
WINDOW deliveries AS (PARTITION BY entity, own_id ORDER BY batch_ts, row_id)
