-- Run history per bronze target and month.
SELECT
    target_object,
    CAST(date_trunc('month', start_time) AS DATE) AS month,
    count(*) AS runs,
    count(*) FILTER (WHERE job_status = 'SUCCESS') AS succeeded,
    count(*) FILTER (WHERE job_status = 'FAILED') AS failed,
    count(*) FILTER (WHERE job_status = 'RUNNING') AS open,
    count(*) FILTER (WHERE job_status = 'SUCCESS' AND error_message = 'NO NEW FILES FOUND') AS empty_runs,
    CAST(sum(rows_processed) AS BIGINT) AS rows_processed,
    CAST(sum(rows_failed) AS BIGINT) AS rows_failed,
    avg(epoch_us(end_time) - epoch_us(start_time)) FILTER (WHERE end_time IS NOT NULL) / 1e6 AS avg_seconds
FROM load_audit
GROUP BY 1, 2
