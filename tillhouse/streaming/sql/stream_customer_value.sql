-- Each customer's lifetime value and segment, once all facts have arrived.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
)
SELECT customer_id, count(*) AS total_orders, coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS lifetime_value,
    min(sale_day) AS first_order_date, max(sale_day) AS last_order_date,
    CASE WHEN lifetime_value >= 5000 THEN 'VIP' WHEN lifetime_value >= 2000 THEN 'Premium'
        WHEN lifetime_value >= 500 THEN 'Regular' ELSE 'New' END AS value_segment
FROM dated JOIN dim_customers USING (customer_key)
GROUP BY customer_id
