-- The complete batches, and how long each waited for its last file.
WITH waiting AS (
    SELECT *, split_part(object_path, '/', 2) AS entity, left(right(object_path, 19), 15) AS batch_stamp
    FROM store_objects
    WHERE regexp_full_match(
        object_path, 'raw-data/(customers/customers|products/products|sales/sales)_[0-9]{8}_[0-9]{6}\.csv')
)
SELECT batch_stamp, min(last_modified) AS first_landed_at, max(last_modified) AS completed_at,
    (epoch_us(completed_at) - epoch_us(first_landed_at)) // 1000000 AS wait_seconds,
    sum(strlen(content))::BIGINT AS total_bytes
FROM waiting
GROUP BY batch_stamp
HAVING count(DISTINCT entity) = 3
