-- The latest 180 rows of the daily contract rejections.
WITH daily AS (
    SELECT rejected_at::DATE AS rejection_date, entity, count(*) AS rejected_rows,
        count(*) FILTER (NOT reviewed) AS pending_review, count(*) FILTER (reviewed) AS reviewed_rows
    FROM rejected_rows
    WHERE stage = 'pre_load'
    GROUP BY 1, 2
)
SELECT *, (row_number() OVER (ORDER BY rejection_date DESC NULLS FIRST, entity))::INT AS position
FROM daily
QUALIFY position <= 180
