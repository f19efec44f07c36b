-- The waiting batches, and the order in which the complete ones are loaded.
WITH waiting AS (
    SELECT *, split_part(object_path, '/', 2) AS entity, left(right(object_path, 19), 15) AS batch_stamp
    FROM store_objects
    WHERE regexp_full_match(
        object_path, 'raw-data/(customers/customers|products/products|sales/sales)_[0-9]{8}_[0-9]{6}\.csv')
),
batches AS (
    SELECT batch_stamp, len(present)::INT AS file_count,
        coalesce(array_to_string([e FOR e IN ['customers', 'products', 'sales'] IF e NOT IN present], ','), '')
            AS missing_entities,
        len(present) = 3 AS is_complete
    FROM (SELECT batch_stamp, list(entity) AS present FROM waiting GROUP BY batch_stamp)
)
SELECT *, if(is_complete, row_number() OVER (PARTITION BY is_complete ORDER BY batch_stamp), NULL) AS queue_position
FROM batches
