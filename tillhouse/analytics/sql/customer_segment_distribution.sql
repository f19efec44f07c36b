-- Customers and their value per segment.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
bought AS (
    SELECT f.*, c.customer_id FROM dated f JOIN dim_customers c USING (customer_key)
),
valued AS (
    SELECT coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS spent
    FROM dim_customers c LEFT JOIN bought USING (customer_id)
    WHERE is_current
    GROUP BY c.customer_key
)
SELECT CASE WHEN spent >= 5000 THEN 'VIP' WHEN spent >= 2000 THEN 'Premium'
        WHEN spent >= 500 THEN 'Regular' ELSE 'New' END AS value_segment,
    count(*) AS customers, sum(spent)::DECIMAL(18,2) AS total_value, avg(spent) AS avg_value
FROM valued
GROUP BY 1
