WITH removal (area, root) AS (
    SELECT area, rel_path FROM (${backup_clear_down})
    UNION ALL SELECT 'logs', rel_path FROM (${log_housekeeping})
    UNION ALL SELECT area, rel_path FROM (${clear_failed_markers})
    UNION ALL SELECT area, batch_path FROM (${processed_batch_clear_down})
    UNION ALL SELECT 'Release', rel_path FROM (${review_release_clear_down})
),
judged AS (
    SELECT area, file_bytes, EXISTS (
        SELECT 1
        FROM removal
        WHERE removal.area = entry.area AND split_part(root, '/', 1) = top
          AND starts_with(rel_path || '/', root || '/')) AS goes
    FROM (${shared/entries}) AS entry
)
SELECT area,
       count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (NOT goes) AS n_kept,
       coalesce(sum(file_bytes) FILTER (goes), 0)::BIGINT AS bytes_removed,
       coalesce(sum(file_bytes) FILTER (NOT goes), 0)::BIGINT AS bytes_kept
FROM judged
GROUP BY area
