-- The page images that reviews are copied from.
SELECT parts[3] AS batch_barcode, parts[4] AS form_barcode, name, rel_path, size_bytes
FROM (${shared/entries})
WHERE area = 'image' AND NOT is_dir AND depth = 5 AND parts[2] = 'day1'
  AND name LIKE '%.TIF' AND name NOT LIKE '.%' AND top NOT LIKE '.%'
