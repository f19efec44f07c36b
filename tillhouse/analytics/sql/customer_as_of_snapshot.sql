-- Each customer as known at the start of 2025.
SELECT customer_id, customer_key, full_name, email, city, state, country, effective_date,
    (SELECT count(*) FROM dim_customers later
        WHERE later.customer_id = c.customer_id AND later.effective_date > '2025-01-01') AS later_versions
FROM dim_customers c
WHERE effective_date <= '2025-01-01' AND coalesce(expiration_date > '2025-01-01', true)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, customer_key DESC) = 1
