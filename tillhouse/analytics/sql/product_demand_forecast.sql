-- Each product's projected demand for 30 days, against its stock.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
live AS (
    SELECT product_id, stock_quantity FROM dim_products WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_key DESC) = 1
),
sold AS (
    SELECT product_id, sale_day - DATE '2025-07-20' AS x, sum(quantity) AS units
    FROM dated JOIN dim_products USING (product_key)
    GROUP BY ALL
),
lines AS (
    SELECT product_id, coalesce(sum(units), 0)::BIGINT AS history_units,
        regr_slope(coalesce(units, 0), x) AS slope, regr_intercept(coalesce(units, 0), x) AS base
    FROM (SELECT product_id, unnest(range(1, 122)) AS x FROM live) LEFT JOIN sold USING (product_id, x)
    GROUP BY product_id
),
projected AS (
    SELECT product_id, history_units, sum(greatest(base + slope * x, 0))::DECIMAL(30,8)::DECIMAL(18,2) AS demand
    FROM (SELECT *, unnest(range(122, 152)) AS x FROM lines)
    GROUP BY product_id, history_units
)
SELECT product_id, stock_quantity, history_units, demand::DOUBLE AS projected_units,
    if(stock_quantity IS NULL, NULL, greatest(demand - stock_quantity, 0))::DOUBLE AS shortfall_units
FROM live JOIN projected USING (product_id)
