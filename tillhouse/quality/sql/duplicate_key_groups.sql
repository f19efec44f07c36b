-- Ids and e-mail addresses that a file holds more than once.
WITH keyed (entity, batch_ts, row_id, column_name, key_value, record) AS (
    SELECT 'customers', batch_ts, row_id, 'customer_id', customer_id, [*COLUMNS(* EXCLUDE (row_id, batch_ts))]
    FROM customer_feed
    UNION ALL
    SELECT 'customers', batch_ts, row_id, 'email', email, [*COLUMNS(* EXCLUDE (row_id, batch_ts))]
    FROM customer_feed
    UNION ALL
    SELECT 'products', batch_ts, row_id, 'product_id', product_id, [*COLUMNS(* EXCLUDE (row_id, batch_ts))]
    FROM product_feed
    UNION ALL
    SELECT 'sales', batch_ts, row_id, 'sale_id', sale_id, [*COLUMNS(* EXCLUDE (row_id, batch_ts))]
    FROM sales_feed
)
SELECT entity, batch_ts, column_name, key_value, count(*) AS occurrences,
    count(DISTINCT record) AS distinct_records, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY entity, batch_ts, column_name, key_value
HAVING count(*) > 1
