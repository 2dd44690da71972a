-- Running or failed loads that started after their target's last success.
WITH marks AS (
    SELECT target_object,
           coalesce(max(CASE WHEN job_status = 'SUCCESS' THEN end_time END), TIMESTAMP '1900-01-01 00:00:00') AS mark
    FROM load_audit
    GROUP BY target_object
)
SELECT a.job_id, a.target_object, a.start_time, a.job_status, a.error_message
FROM load_audit a
JOIN marks m USING (target_object)
WHERE a.job_status IN ('RUNNING', 'FAILED') AND a.start_time > m.mark
