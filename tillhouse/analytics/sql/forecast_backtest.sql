-- The error and band coverage of the revenue forecast at past month starts.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
daily AS (
    SELECT sale_day, coalesce(sum(net_amount), 0) AS revenue FROM dated GROUP BY sale_day
),
history AS (
    SELECT origin::DATE AS origin_date, revenue, row_number() OVER (PARTITION BY origin ORDER BY sale_day) AS x
    FROM generate_series(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 MONTH) origins (origin)
    LEFT JOIN daily ON sale_day BETWEEN origin::DATE - 120 AND origin::DATE
),
lines AS (
    SELECT origin_date, count(revenue) AS n,
        if(n > 1, regr_slope(revenue, x), 0) AS revenue_slope,
        if(n > 1, regr_intercept(revenue, x), coalesce(avg(revenue), 0)) AS revenue_base,
        1.96 * coalesce(stddev_samp(revenue), 0) AS revenue_band
    FROM history
    GROUP BY origin_date
),
scored AS (
    SELECT *, revenue_base + revenue_slope * (n + k) AS line, coalesce(revenue, 0) AS actual
    FROM (SELECT *, unnest(range(1, 31)) AS k FROM lines) LEFT JOIN daily ON sale_day = origin_date + k::INT
)
SELECT origin_date, max(n)::INT AS history_days, sum(greatest(line, 0)) AS forecast_revenue,
    sum(actual)::DECIMAL(18,2) AS actual_revenue, avg(abs(greatest(line, 0) - actual)) AS mean_abs_error,
    (count(*) FILTER (actual BETWEEN greatest(line - revenue_band, 0) AND greatest(line + revenue_band, 0)))::INT
        AS days_in_band
FROM scored
GROUP BY origin_date
