SELECT top AS batch_name, max(mtime) AS last_change,
       count(*) FILTER (NOT is_dir) AS n_files, sum(file_bytes)::BIGINT AS n_bytes
FROM (${shared/entries})
WHERE area IN ('Batches_DATA', 'Batches_POST_OCR')
  AND top IN (SELECT rel_path FROM file_listing WHERE area = 'Batches_DATA' AND is_dir)
  AND top IN (SELECT rel_path FROM file_listing WHERE area = 'Batches_POST_OCR' AND is_dir)
GROUP BY top
HAVING last_change + INTERVAL 100 SECONDS <= ${shared/now}
