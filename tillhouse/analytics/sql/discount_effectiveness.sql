-- Orders, revenue and order value per month and discount band.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
)
SELECT period_month,
    CASE WHEN discount_percent IS NULL OR discount_percent = 0 THEN 'No Discount'
        WHEN discount_percent <= 10 THEN 'Low Discount (1-10%)'
        WHEN discount_percent <= 20 THEN 'Medium Discount (11-20%)'
        ELSE 'High Discount (>20%)' END AS discount_band,
    count(DISTINCT sale_id) AS total_orders, coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS net_revenue,
    coalesce(sum(discount_amount), 0)::DECIMAL(18,2) AS discount_amount,
    coalesce(avg(net_amount), 0)::DECIMAL(30,8)::DECIMAL(18,2) AS avg_order_value
FROM dated
GROUP BY 1, 2
