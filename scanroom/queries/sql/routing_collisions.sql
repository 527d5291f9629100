WITH latest AS (
    SELECT * FROM file_listing ANTI JOIN resubmitted_listing USING (area, rel_path)
    UNION ALL BY NAME
    SELECT * FROM resubmitted_listing
),
planned AS (
    WITH file_listing AS (FROM latest)
    SELECT rel_path AS source, dest_area, dest_path FROM (${route_scanned_batches})
    UNION ALL
    SELECT rel_path, 'Batches_PRE_OCR_BACKUP', backup_path FROM (${pre_ocr_backup_plan})
)
SELECT dest_area, dest_path, count(*) AS n_sources, min(source) AS first_source,
       bool_or(rel_path IS NOT NULL) AS is_taken
FROM planned LEFT JOIN latest ON area = dest_area AND rel_path = dest_path
WHERE dest_area IS NOT NULL
  AND source IN (SELECT rel_path FROM latest WHERE area = 'Batches_PRE_OCR' AND NOT is_dir)
GROUP BY dest_area, dest_path
HAVING n_sources > 1 OR is_taken
