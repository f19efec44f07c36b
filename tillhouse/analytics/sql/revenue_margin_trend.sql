-- Monthly revenue, profit and mean category margin, with and without filters.
WITH dated AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day,
        date_trunc('month', sale_day)::DATE AS period_month
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231 AND sale_day IS NOT NULL
),
priced AS (
    SELECT f.*, coalesce(p.category, 'Unknown') AS category, coalesce(f.quantity * p.cost_price, 0) AS cost,
        coalesce(f.net_amount, 0) - cost AS profit
    FROM dated f LEFT JOIN dim_products p USING (product_key)
),
selected AS (
    SELECT 'all' AS selection, * FROM priced
    UNION ALL
    SELECT 'filtered', * FROM priced
    WHERE period_month BETWEEN '2024-03-15' AND '2025-06-01' AND category IN ('Electronics', 'Clothing')
),
margins AS (
    SELECT selection, period_month, coalesce(sum(net_amount), 0) AS net_revenue, sum(profit) AS gross_profit,
        coalesce((100 * gross_profit / nullif(net_revenue, 0))::DECIMAL(30,10)::DECIMAL(18,2), 0) AS gross_margin_pct
    FROM selected
    GROUP BY selection, period_month, category
)
SELECT selection, period_month, sum(net_revenue)::DECIMAL(18,2) AS net_revenue,
    sum(gross_profit)::DECIMAL(18,2) AS gross_profit, avg(gross_margin_pct) AS gross_margin_pct
FROM margins
GROUP BY selection, period_month
