-- Monthly sales with growth over the month before.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
months AS (
    SELECT year(period_month)::INT AS year, month(period_month)::INT AS month,
        monthname(period_month) AS month_name, count(DISTINCT sale_id) AS total_orders,
        count(DISTINCT customer_key) AS unique_customers, sum(net_amount)::DECIMAL(18,2) AS net_sales,
        sum(quantity)::BIGINT AS units_sold, avg(net_amount) AS avg_order_value
    FROM dated
    GROUP BY period_month
)
SELECT *,
    if(prev_month_sales > 0, 100 * (net_sales - prev_month_sales) / prev_month_sales, NULL)
        ::DECIMAL(30,10)::DECIMAL(18,2) AS mom_growth_pct
FROM (SELECT *, lag(net_sales) OVER (ORDER BY year, month) AS prev_month_sales FROM months)
