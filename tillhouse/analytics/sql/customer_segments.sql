-- Spending and segment of the current customer versions.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
)
SELECT customer_id, full_name, city, state, country, age_group, count(DISTINCT sale_id) AS total_orders,
    sum(net_amount)::DECIMAL(18,2) AS total_spent, avg(net_amount) AS avg_order_value,
    min(sale_day) AS first_purchase_date, max(sale_day) AS last_purchase_date,
    CASE WHEN total_spent >= 5000 THEN 'VIP' WHEN total_spent >= 2000 THEN 'Premium'
        WHEN total_spent >= 500 THEN 'Regular' ELSE 'New' END AS customer_segment
FROM dated JOIN dim_customers USING (customer_key)
WHERE is_current
GROUP BY customer_id, full_name, city, state, country, age_group
