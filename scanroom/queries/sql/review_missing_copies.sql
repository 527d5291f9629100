WITH item AS (
    SELECT name AS item_name,
           split_part(name, '_', 1) AS batch_barcode, split_part(name, '_', 2) AS form_barcode
    FROM (${shared/entries})
    WHERE area = 'Work' AND is_dir AND depth = 1 AND contains(name, '_')
)
SELECT item_name, source.name AS file_name,
       CASE count(made.rel_path) WHEN 0 THEN 'missing' ELSE 'size_differs' END AS finding,
       min(source.rel_path) AS source_path
FROM item
JOIN (${shared/source_images}) AS source USING (batch_barcode, form_barcode)
LEFT JOIN file_listing AS made
       ON made.area = 'Work' AND NOT made.is_dir AND made.rel_path = item_name || '/' || source.name
GROUP BY item_name, source.name
HAVING bool_or(made.size_bytes = source.size_bytes) IS NOT TRUE
