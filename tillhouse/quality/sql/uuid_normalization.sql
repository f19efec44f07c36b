-- The ids that are not canonical version-4 UUIDs, with their repair.
WITH fields AS (
    SELECT 'customers' AS entity, * FROM customer_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_ts))))
    UNION ALL
    SELECT 'products' AS entity, * FROM product_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_ts))))
    UNION ALL
    SELECT 'sales' AS entity, * FROM sales_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_ts))))
),
ids AS (
    SELECT *, lower(regexp_replace(raw_value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS trimmed,
        replace(regexp_replace(regexp_replace(trimmed, '^urn:uuid:', ''), '^\{(.*)\}$', '\1'), '-', '') AS h
    FROM fields
    WHERE column_name IN ('customer_id', 'product_id', 'sale_id')
),
spelled AS (
    SELECT *, h[13] = '4' AND h[17] IN ('8', '9', 'a', 'b') AS is_version_4,
        if(regexp_full_match(h, '[0-9a-f]{32}'),
            concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32]), NULL) AS normalized_id
    FROM ids
)
SELECT entity, row_id, column_name, raw_value, normalized_id,
    CASE WHEN coalesce(trimmed, '') = '' THEN 'blank' WHEN normalized_id IS NULL THEN 'malformed'
        WHEN is_version_4 THEN 'repaired' ELSE 'other_version' END AS verdict
FROM spelled
WHERE (is_version_4 AND raw_value = normalized_id) IS NOT TRUE
