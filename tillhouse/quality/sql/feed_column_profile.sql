-- Missing values, distinct values and ranges of every field of every file.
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
present AS (
    SELECT *, nullif(nullif(raw_value, ''), 'None') AS value,
        regexp_replace(raw_value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed,
        if(regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?'), trimmed, NULL)::DOUBLE
            AS number
    FROM fields
)
SELECT batch_ts, entity, column_name, count(value) AS non_null_count, count(*) - count(value) AS null_count,
    (100 * null_count / nullif(count(*), 0))::DECIMAL(30,10)::DECIMAL(5,2) AS null_pct,
    count(DISTINCT value) AS unique_count,
    (100 * unique_count / nullif(count(*), 0))::DECIMAL(30,10)::DECIMAL(5,2) AS uniqueness_pct,
    min(number) AS min_value, max(number) AS max_value,
    coalesce(round(try_cast(favg(number) AS DECIMAL(28,10)), 4)::DOUBLE, favg(number)) AS mean_value,
    if(count(number) = 0, min(length(value)), NULL)::INT AS min_length,
    if(count(number) = 0, max(length(value)), NULL)::INT AS max_length,
    if(count(number) = 0, avg(length(value)), NULL)::DECIMAL(30,10)::DECIMAL(12,1) AS avg_length
FROM present
GROUP BY batch_ts, entity, column_name
