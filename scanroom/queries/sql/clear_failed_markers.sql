SELECT area, rel_path, parent AS batch_path
FROM (${shared/entries})
WHERE area IN ('Batches_DATA', 'Batches_POST_OCR') AND name = 'batch.failed' AND NOT is_dir
