SELECT rel_path, coalesce(parts[-2], area) AS batch_folder
FROM (${shared/entries})
WHERE area = 'Batches_DATA' AND name = 'docinfo.txt'
  AND mtime + INTERVAL 120 MINUTES < ${shared/now}
