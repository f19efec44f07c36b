-- Cost of goods as booked and with the version in force on the sale day.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
restated AS (
    SELECT period_month, coalesce(b.category, 'Unknown') AS category, quantity, b.cost_price AS booked_cost,
        r.product_key != b.product_key AS is_restated,
        if(r.product_key IS NULL, b.cost_price, r.cost_price) AS restated_cost
    FROM dated JOIN dim_products b USING (product_key)
    LEFT JOIN dim_products r ON r.product_id = b.product_id
        AND r.effective_date <= sale_day AND coalesce(r.expiration_date, 'infinity') > sale_day
    QUALIFY row_number() OVER (PARTITION BY sale_key ORDER BY r.effective_date DESC, r.product_key DESC) = 1
)
SELECT period_month, category, count(*) AS total_orders, count(*) FILTER (is_restated) AS restated_orders,
    coalesce(sum(quantity * booked_cost), 0)::DECIMAL(18,2) AS booked_cogs,
    coalesce(sum(quantity * restated_cost), 0)::DECIMAL(18,2) AS restated_cogs,
    (restated_cogs - booked_cogs)::DECIMAL(18,2) AS cogs_change
FROM restated
GROUP BY period_month, category
