SELECT rel_path AS source_path, item_name || '/' || name AS work_path, size_bytes
FROM (${shared/new_items})
JOIN (${shared/source_images}) USING (batch_barcode, form_barcode)
