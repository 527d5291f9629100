SELECT file.area, file.rel_path,
       CASE WHEN saved.rel_path IS NULL THEN 'missing' ELSE 'size_differs' END AS finding,
       file.size_bytes, saved.size_bytes AS backup_bytes
FROM (${shared/entries}) AS file
JOIN file_listing AS marker
  ON marker.area = file.area AND marker.rel_path = top || '/batch.processed'
LEFT JOIN file_listing AS saved
       ON saved.area = file.area || '_BACKUP' AND saved.rel_path = file.rel_path
      AND NOT saved.is_dir
WHERE file.area IN ('Batches_DATA', 'Batches_POST_OCR') AND NOT file.is_dir
  AND name NOT IN ('batch.processed', 'batch.failed')
  AND saved.size_bytes IS DISTINCT FROM file.size_bytes
