-- Rejections and waiting sales value per rule.
WITH records AS (
    SELECT *, list_distinct(violated_rules) AS names, count(*) OVER (PARTITION BY stage, entity) AS all_records,
        if(json_valid(source_data), source_data, NULL) ->> 'total_amount' AS member,
        regexp_replace(member, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS amount,
        regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?') AS is_number
    FROM rejected_rows
)
SELECT stage, entity, rule_name, count(*) AS rejected_rows,
    (100 * count(*) / nullif(max(all_records), 0))::DECIMAL(30,10)::DECIMAL(5,2) AS share_pct,
    count(*) FILTER (NOT reviewed) AS pending_review,
    coalesce(sum(try_cast(amount AS DECIMAL(12,2))) FILTER (NOT reviewed AND is_number), 0)::DECIMAL(18,2)
        AS pending_amount
FROM (SELECT *, unnest(if(len(names) > 0, names, ['unknown'])) AS rule_name FROM records)
GROUP BY stage, entity, rule_name
