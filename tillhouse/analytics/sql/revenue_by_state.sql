-- Revenue and orders of each state, and the mean of its cities' repeat rates.
WITH versions AS (
    SELECT customer_key, count(DISTINCT sale_id) AS orders FROM fact_sales GROUP BY customer_key
),
cities AS (
    SELECT state, city, count(DISTINCT sale_id) AS total_orders, count(DISTINCT customer_key) AS active_customers,
        coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS net_revenue,
        coalesce(avg(net_amount), 0)::DECIMAL(30,8)::DECIMAL(18,2) AS avg_order_value,
        (100 * count(DISTINCT customer_key) FILTER (orders > 1) / active_customers)
            ::DECIMAL(30,10)::DECIMAL(6,2) AS repeat_customer_rate_pct
    FROM fact_sales JOIN dim_customers USING (customer_key) JOIN versions USING (customer_key)
    GROUP BY state, city
)
SELECT state, sum(net_revenue)::DECIMAL(18,2) AS net_revenue,
    (SELECT count(DISTINCT sale_id) FROM fact_sales JOIN dim_customers c USING (customer_key)
        WHERE c.state IS NOT DISTINCT FROM cities.state) AS total_orders,
    avg(repeat_customer_rate_pct) AS repeat_customer_rate_pct
FROM cities
GROUP BY state
