WITH ${shared/scans}
SELECT batch_path, rel_path,
       batch_name || substr(rel_path, length(batch_path) + 1) AS backup_path,
       is_dir, size_bytes
FROM ready JOIN scan USING (top)
WHERE starts_with(rel_path || '/', batch_path || '/') AND rel_path <> batch_path || '/batch.scanned'
