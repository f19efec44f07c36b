-- All CSV objects, with entity and stamp where the name has them.
WITH files AS (
    SELECT *, if('/' IN object_path, split_part(object_path, '/', 1), NULL) AS bucket,
        regexp_replace(object_path, '^[^/]*/', '') AS object_name,
        regexp_full_match(object_name, '(customers/customers|products/products|sales/sales)_[0-9]{8}_[0-9]{6}\.csv')
            AS is_batch_file
    FROM store_objects
    WHERE object_path ILIKE '%.csv'
)
SELECT object_path, bucket, object_name, strlen(content) AS size_bytes, last_modified, content_type,
    if(is_batch_file, split_part(object_name, '/', 1), NULL) AS entity,
    if(is_batch_file, left(right(object_name, 19), 15), NULL) AS batch_stamp
FROM files
