SELECT batch_barcode, form_barcode, company_number, doc_type, seq, item_name,
       count(rel_path) AS n_images
FROM (${shared/new_items})
LEFT JOIN (${shared/source_images}) USING (batch_barcode, form_barcode)
GROUP BY ALL
