-- Lifetime value, recency and segment across all versions of a customer.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
bought AS (
    SELECT f.*, c.customer_id FROM dated f JOIN dim_customers c USING (customer_key)
)
SELECT c.customer_key, customer_id, full_name, city, state, country, age_group,
    count(DISTINCT sale_id) AS total_orders, coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS lifetime_value,
    coalesce(avg(net_amount), 0)::DECIMAL(30,8)::DECIMAL(18,2) AS avg_order_value,
    min(sale_day) AS first_order_date, max(sale_day) AS last_order_date,
    (DATE '2025-11-18' - max(sale_day))::INT AS recency_days,
    CASE WHEN lifetime_value >= 5000 THEN 'VIP' WHEN lifetime_value >= 2000 THEN 'Premium'
        WHEN lifetime_value >= 500 THEN 'Regular' ELSE 'New' END AS value_segment
FROM dim_customers c LEFT JOIN bought USING (customer_id)
WHERE is_current
GROUP BY c.customer_key, customer_id, full_name, city, state, country, age_group
