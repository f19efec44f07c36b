-- Orders, customers, units, discounts and revenue per day.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
)
SELECT sale_day AS full_date, year(sale_day)::INT AS year, quarter(sale_day)::INT AS quarter,
    month(sale_day)::INT AS month, monthname(sale_day) AS month_name, dayname(sale_day) AS day_name,
    isodow(sale_day) > 5 AS is_weekend, count(DISTINCT sale_id) AS total_orders,
    count(DISTINCT customer_key) AS unique_customers, sum(quantity)::BIGINT AS total_units_sold,
    sum(total_amount)::DECIMAL(18,2) AS gross_sales, sum(discount_amount)::DECIMAL(18,2) AS total_discounts,
    sum(net_amount)::DECIMAL(18,2) AS net_sales, avg(net_amount) AS avg_order_value
FROM dated
GROUP BY sale_day
