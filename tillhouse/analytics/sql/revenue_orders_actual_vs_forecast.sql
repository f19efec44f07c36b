-- The last month of actual orders and revenue, followed by the forecast.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
history AS (
    SELECT sale_day, count(DISTINCT sale_id) AS orders, coalesce(sum(net_amount), 0) AS revenue,
        row_number() OVER (ORDER BY sale_day) AS x
    FROM dated
    WHERE sale_day BETWEEN '2025-07-21' AND '2025-11-18'
    GROUP BY sale_day
),
lines AS (
    SELECT count(*) AS n,
        if(n > 1, regr_slope(orders, x), 0) AS orders_slope,
        if(n > 1, regr_intercept(orders, x), coalesce(avg(orders), 0)) AS orders_base,
        1.96 * coalesce(stddev_samp(orders), 0) AS orders_band,
        if(n > 1, regr_slope(revenue, x), 0) AS revenue_slope,
        if(n > 1, regr_intercept(revenue, x), coalesce(avg(revenue), 0)) AS revenue_base,
        1.96 * coalesce(stddev_samp(revenue), 0) AS revenue_band
    FROM history
),
ahead AS (
    SELECT *, DATE '2025-11-18' + k::INT AS forecast_date, orders_base + orders_slope * (n + k) AS orders,
        revenue_base + revenue_slope * (n + k) AS revenue
    FROM (SELECT *, unnest(range(1, 31)) AS k FROM lines)
),
series AS (
    SELECT sale_day AS metric_date, 'actual' AS series_type, orders AS orders_count, revenue AS amount
    FROM history
    WHERE sale_day >= '2025-10-19'
    UNION ALL
    SELECT forecast_date, 'forecast', greatest(orders, 0)::DECIMAL(30,8)::BIGINT,
        greatest(revenue, 0)::DECIMAL(30,8)::DECIMAL(18,2)
    FROM ahead
)
SELECT metric_date, series_type, orders_count, amount::DOUBLE AS revenue_amount FROM series
