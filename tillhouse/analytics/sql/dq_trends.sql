-- Pass rates, quarantined rows and halts per day and entity.
SELECT validated_at::DATE AS validation_date, entity, count(*) AS validation_runs,
    avg(pass_rate) AS avg_pass_rate, sum(total_rows)::BIGINT AS total_rows_processed,
    sum(quarantined_rows)::BIGINT AS total_quarantined, count(*) FILTER (batch_halted) AS batches_halted
FROM validation_runs
GROUP BY 1, 2
