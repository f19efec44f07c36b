-- Customers of each first-purchase month who buy in each later month.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
bought AS (
    SELECT f.*, c.customer_id FROM dated f JOIN dim_customers c USING (customer_key)
),
members AS (
    SELECT customer_id, min(period_month) AS cohort_month FROM bought GROUP BY customer_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM members GROUP BY cohort_month
)
SELECT cohort_month, period_month AS activity_month, cohort_customers,
    count(DISTINCT customer_id) AS active_customers,
    (100 * active_customers / nullif(cohort_customers, 0))::DECIMAL(30,10)::DECIMAL(6,2) AS retention_pct,
    date_diff('month', cohort_month, period_month)::INT AS cohort_age_months
FROM bought JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, period_month, cohort_customers
