WITH image AS (SELECT image_id FROM linked_record WHERE source_table = 'image'),
pointer (column_name, key, found) AS (
    SELECT 'envelope_batch_id', envelope_batch_id AS k, k IN (SELECT batch_id FROM scan_batch)
    FROM envelope
    UNION ALL
    SELECT 'batch_event_batch_id', batch_event_batch_id AS k,
           k IN (SELECT batch_id FROM scan_batch)
    FROM batch_event
    UNION ALL
    SELECT 'form_envelope_id', form_envelope_id AS k, k IN (SELECT envelope_id FROM envelope)
    FROM form
    UNION ALL
    SELECT 'covering_letter_envelope_id', covering_letter_envelope_id AS k,
           k IN (SELECT envelope_id FROM envelope)
    FROM covering_letter
    UNION ALL
    SELECT 'form_status', form_status AS k, k IN (SELECT form_status_type_id FROM form_status_type)
    FROM form
    UNION ALL
    SELECT 'form_event_form_id', form_event_form_id AS k, k IN (SELECT form_id FROM form)
    FROM form_event
    UNION ALL
    SELECT 'form_event_creator_id', form_event_creator_id AS k,
           k IN (SELECT account_id FROM staff_account)
    FROM form_event
    UNION ALL
    SELECT 'batch_event_creator_id', batch_event_creator_id AS k,
           k IN (SELECT account_id FROM staff_account)
    FROM batch_event
    UNION ALL
    SELECT 'form_image_id', form_image_id AS k, k IN (FROM image) FROM form
    UNION ALL
    SELECT 'covering_letter_image_id', covering_letter_image_id AS k, k IN (FROM image)
    FROM covering_letter
),
audited (column_name) AS (
    SELECT unnest([
        'envelope_batch_id', 'batch_event_batch_id', 'form_envelope_id',
        'covering_letter_envelope_id', 'form_status', 'form_event_form_id', 'form_event_creator_id',
        'batch_event_creator_id', 'form_image_id', 'covering_letter_image_id'])
)
SELECT audited.column_name,
       count(pointer.column_name) AS n_rows,
       count(pointer.column_name) - count(key) AS n_null,
       count(key) FILTER (found IS NOT TRUE) AS n_orphan,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS n_missing_keys
FROM audited LEFT JOIN pointer ON pointer.column_name = audited.column_name
GROUP BY audited.column_name
