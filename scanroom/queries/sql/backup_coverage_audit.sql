WITH pre AS (SELECT * FROM (${shared/entries}) WHERE area = 'Batches_PRE_OCR_BACKUP'),
post AS (SELECT * FROM file_listing WHERE area = 'Batches_POST_OCR_BACKUP')
SELECT pre.rel_path, top AS batch_name,
       CASE WHEN post.rel_path IS NULL THEN 'missing' ELSE 'size_differs' END AS finding,
       pre.size_bytes AS pre_bytes, post.size_bytes AS post_bytes
FROM pre LEFT JOIN post ON post.rel_path = pre.rel_path AND NOT post.is_dir
WHERE NOT pre.is_dir AND depth > 1 AND ends_with(name, '.tif')
  AND top IN (SELECT rel_path FROM pre WHERE is_dir)
  AND top IN (SELECT rel_path FROM post WHERE is_dir)
  AND post.size_bytes IS DISTINCT FROM pre.size_bytes
