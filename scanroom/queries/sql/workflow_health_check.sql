SELECT 'invalid_form' AS section,
       form_id::VARCHAR AS item,
       format('Batch: {} - form id: {} form barcode: {} has status: {} ({}) - please investigate',
              coalesce(batch_name, ''), form_id, coalesce(form_barcode, ''), form_status,
              coalesce(form_status_type_description, '')) AS message
FROM (${shared/batch_forms})
JOIN form_status_type ON form_status_type_id = form_status
WHERE form_status IN (3, 4, 13, 14, 15)
UNION ALL
SELECT 'unprocessed_entry',
       area || '/' || rel_path,
       format('{} contains unprocessed folder {} - please investigate', area, name)
FROM (${shared/entries})
WHERE area IN ('Batches_DATA', 'Batches_PRE_OCR', 'Batches_POST_OCR', 'Batches_PROCESSING_FAILED')
  AND regexp_matches(name, '^(ENW_|SC|NI_)')
