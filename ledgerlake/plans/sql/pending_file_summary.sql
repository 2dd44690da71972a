-- Per feed with pending files: count, sorted base names, and loaded paths under its folder.
WITH marks AS (
    SELECT target_object, max(end_time) AS mark
    FROM load_audit WHERE job_status = 'SUCCESS' GROUP BY target_object
),
pending AS (
    SELECT f.file_path, f.feed_name
    FROM landed_files f
    LEFT JOIN marks m ON m.target_object = 'bronze.' || lower(f.feed_name)
    WHERE f.modified_at > coalesce(m.mark, TIMESTAMP '1900-01-01 00:00:00')
      AND NOT EXISTS (SELECT 1 FROM loaded_files l WHERE l.file_path = f.file_path AND l.modified_at = f.modified_at)
),
folders AS (
    SELECT DISTINCT feed_name, split_part(file_path, '/', 1) AS folder FROM landed_files
),
loaded AS (
    SELECT fo.feed_name, count(DISTINCT l.file_path) AS loaded_names
    FROM folders fo JOIN (SELECT DISTINCT file_path FROM loaded_files) l ON starts_with(l.file_path, fo.folder)
    GROUP BY fo.feed_name
)
SELECT p.feed_name, count(*) AS pending_files,
       list_sort(list_distinct(list(split_part(p.file_path, '/', -1)))) AS file_names,
       coalesce(max(lo.loaded_names), 0) AS loaded_names
FROM pending p LEFT JOIN loaded lo USING (feed_name)
GROUP BY p.feed_name
