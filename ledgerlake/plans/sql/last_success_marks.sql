-- High-water mark and run counts per bronze target.
SELECT
    target_object,
    coalesce(max(CASE WHEN job_status = 'SUCCESS' THEN end_time END), TIMESTAMP '1900-01-01 00:00:00') AS last_success_end,
    count(*) FILTER (WHERE job_status = 'SUCCESS') AS success_runs,
    count(*) FILTER (WHERE job_status = 'FAILED') AS failed_runs,
    count(*) FILTER (WHERE job_status = 'RUNNING') AS open_runs
FROM load_audit
GROUP BY target_object
