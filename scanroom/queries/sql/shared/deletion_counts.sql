-- The rows that the cascade deletes and keeps in each table.
WITH judged (table_name, goes) AS (
    SELECT 'scan_batch', batch_id IN (FROM purged_batch) FROM scan_batch
    UNION ALL
    SELECT 'batch_event', batch_event_batch_id IN (FROM purged_batch) FROM batch_event
    UNION ALL
    SELECT 'envelope', envelope_batch_id IN (FROM purged_batch) FROM envelope
    UNION ALL
    SELECT 'form', form_id IN (SELECT id FROM purged_form) FROM form
    UNION ALL
    SELECT 'form_event', form_event_form_id IN (SELECT id FROM purged_form) FROM form_event
    UNION ALL
    SELECT 'covering_letter', covering_letter_id IN (SELECT id FROM purged_letter)
    FROM covering_letter
    UNION ALL
    SELECT source_table, goes FROM judged_record
)
SELECT name AS table_name,
       count(judged.table_name) FILTER (goes) AS n_deleted,
       count(judged.table_name) FILTER (goes IS NOT TRUE) AS n_kept
FROM (${shared/source_tables}) LEFT JOIN judged ON judged.table_name = name
GROUP BY name
