-- Landed files newer than their feed's last successful load and not yet loaded.
WITH marks AS (
    SELECT target_object, max(end_time) AS mark
    FROM load_audit
    WHERE job_status = 'SUCCESS'
    GROUP BY target_object
)
SELECT f.file_path, f.feed_name, f.modified_at
FROM landed_files f
LEFT JOIN marks m ON m.target_object = 'bronze.' || lower(f.feed_name)
WHERE f.modified_at > coalesce(m.mark, TIMESTAMP '1900-01-01 00:00:00')
  AND NOT EXISTS (
      SELECT 1 FROM loaded_files l
      WHERE l.file_path = f.file_path AND l.modified_at = f.modified_at
  )
