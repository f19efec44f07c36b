-- The 100 most recent load tasks.
SELECT run_id, (row_number() OVER (ORDER BY run_date DESC NULLS FIRST, run_id DESC))::INT AS position,
    run_date, job_name, dag_id, status, records_processed, records_inserted, records_updated,
    records_rejected, execution_time_seconds, error_message
FROM etl_runs
QUALIFY position <= 100
