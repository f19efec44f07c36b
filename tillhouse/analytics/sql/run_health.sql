-- Every logged load task.
SELECT run_id, run_date, job_name, dag_id, status, records_processed, records_inserted, records_updated,
    records_rejected, execution_time_seconds, error_message
FROM etl_runs
