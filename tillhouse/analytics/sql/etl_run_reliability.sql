-- Success and duration per month and load task.
SELECT date_trunc('month', run_date)::DATE AS run_month, job_name, count(*) AS runs,
    count(*) FILTER (status = 'success') AS succeeded, count(*) FILTER (status = 'failed') AS failed,
    (100 * succeeded / nullif(runs, 0))::DECIMAL(30,10)::DECIMAL(5,2) AS success_pct,
    sum(coalesce(records_inserted, 0)::BIGINT + coalesce(records_updated, 0))::BIGINT AS rows_written,
    coalesce(sum(records_rejected), 0)::BIGINT AS rows_rejected, avg(execution_time_seconds) AS avg_seconds,
    max(execution_time_seconds) AS max_seconds, count(*) FILTER (execution_time_seconds > 3600) AS over_limit
FROM etl_runs
GROUP BY 1, 2
