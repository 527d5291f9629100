WITH dated AS (
    SELECT area, size_bytes, (
        SELECT min(greatest(around.mtime::DATE + keep_days + 1, ${shared/now}::DATE))
        FROM (${shared/expiring}) AS around
        WHERE around.area = file.area AND around.top = file.top
          AND starts_with(file.rel_path || '/', around.rel_path || '/')) AS expiry_day
    FROM (${shared/entries}) AS file
    WHERE NOT is_dir
      AND area IN ('Batches_DATA_BACKUP', 'Batches_PRE_OCR_BACKUP', 'Batches_POST_OCR_BACKUP',
                   'Batches_RESCAN', 'Batches_HEADERS')
)
SELECT area, expiry_day, count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes
FROM dated
GROUP BY area, expiry_day
