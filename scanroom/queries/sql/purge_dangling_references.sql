WITH ${shared/purged}
SELECT 'form' AS table_name, form_id AS row_id, form_image_id AS image_id
FROM form ANTI JOIN purged_form ON id = form_id
WHERE form_image_id IN (FROM lost_image)
UNION ALL
SELECT 'covering_letter', covering_letter_id, covering_letter_image_id
FROM covering_letter ANTI JOIN purged_letter ON id = covering_letter_id
WHERE covering_letter_image_id IN (FROM lost_image)
UNION ALL
SELECT source_table, record_id, image_id
FROM judged_record
WHERE source_table IN ('image_event', 'image_exception', 'image_comment', 'attachment')
  AND NOT goes AND image_id IN (FROM lost_image)
