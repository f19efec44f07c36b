-- Customer ids that shared e-mail addresses connect.
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
        lower(regexp_replace(email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS address
    FROM dim_customers
    WHERE '@' IN email
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN uses a ON a.customer_id = r.other_id JOIN uses b ON b.address = a.address
),
members AS (
    SELECT customer_id, min(other_id) AS cluster_id FROM reached GROUP BY customer_id
),
clusters AS (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_size, count(DISTINCT address) AS cluster_addresses
    FROM members JOIN uses USING (customer_id)
    GROUP BY cluster_id
)
SELECT customer_id, cluster_id, cluster_size, cluster_addresses
FROM members JOIN clusters USING (cluster_id)
WHERE cluster_size > 1
