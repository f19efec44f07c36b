-- Orders and revenue per month and payment method.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
)
SELECT period_month, payment_method, count(DISTINCT sale_id) AS total_orders,
    coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS net_revenue
FROM dated
GROUP BY period_month, payment_method
