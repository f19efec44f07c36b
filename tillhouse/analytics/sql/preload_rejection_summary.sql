-- Contract rejections per day and entity.
SELECT rejected_at::DATE AS rejection_date, entity, count(*) AS rejected_rows,
    count(*) FILTER (NOT reviewed) AS pending_review, count(*) FILTER (reviewed) AS reviewed_rows
FROM rejected_rows
WHERE stage = 'pre_load'
GROUP BY 1, 2
