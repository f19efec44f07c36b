-- Lifetime totals, and revenue to date as of 2025-11-18.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
)
SELECT DATE '2025-11-18' AS as_of_date, count(DISTINCT sale_id) AS lifetime_orders,
    count(DISTINCT customer_key) AS lifetime_customers,
    coalesce(sum(net_amount), 0)::DECIMAL(18,2) AS lifetime_revenue,
    coalesce(avg(net_amount), 0)::DECIMAL(30,8)::DECIMAL(18,2) AS lifetime_aov,
    coalesce(sum(net_amount) FILTER (sale_day BETWEEN '2025-11-01' AND '2025-11-18'), 0)::DECIMAL(18,2) AS revenue_mtd,
    coalesce(sum(net_amount) FILTER (sale_day BETWEEN '2025-10-01' AND '2025-11-18'), 0)::DECIMAL(18,2) AS revenue_qtd,
    coalesce(sum(net_amount) FILTER (sale_day BETWEEN '2025-01-01' AND '2025-11-18'), 0)::DECIMAL(18,2) AS revenue_ytd
FROM dated
