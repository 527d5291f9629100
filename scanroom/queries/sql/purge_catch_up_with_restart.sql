-- A row goes on the first night on which anything that it depends on goes.
WITH ${shared/purged},
night AS (
    SELECT batch_id, greatest(batch_processed_date::DATE + 30, ${shared/now}::DATE - 2) AS day
    FROM purged_batch JOIN scan_batch USING (batch_id)
),
form_night AS (SELECT * FROM purged_form JOIN night USING (batch_id)),
letter_night AS (SELECT * FROM purged_letter JOIN night USING (batch_id)),
judged (table_name, day) AS (
    SELECT 'scan_batch', day FROM scan_batch LEFT JOIN night USING (batch_id)
    UNION ALL
    SELECT 'batch_event', day FROM batch_event LEFT JOIN night ON batch_id = batch_event_batch_id
    UNION ALL
    SELECT 'envelope', day FROM envelope LEFT JOIN night ON batch_id = envelope_batch_id
    UNION ALL
    SELECT 'form', day FROM form LEFT JOIN form_night ON id = form_id
    UNION ALL
    SELECT 'form_event', day FROM form_event LEFT JOIN form_night ON id = form_event_form_id
    UNION ALL
    SELECT 'covering_letter', day
    FROM covering_letter LEFT JOIN letter_night ON id = covering_letter_id
    UNION ALL
    SELECT source_table, least(
        (SELECT min(day) FROM form_night
         WHERE image = image_id AND source_table NOT IN ('form_issue', 'entity_lock')),
        (SELECT min(day) FROM letter_night WHERE image = image_id AND source_table = 'image'),
        (SELECT min(day) FROM form_night
         WHERE id = form_id AND source_table IN ('form_issue', 'attachment')),
        (SELECT min(day) FROM form_night
         WHERE id = lock_entity_id AND source_table = 'entity_lock' AND lock_type_id = 2),
        (SELECT min(day) FROM letter_night
         WHERE id = lock_entity_id AND source_table = 'entity_lock' AND lock_type_id = 1))
    FROM linked_record
),
wanted AS (
    SELECT name, ${shared/now}::DATE - unnest([2, 1, 0]) AS run_day FROM (${shared/source_tables})
)
SELECT run_day, name AS table_name,
       count(judged.table_name) FILTER (day = run_day) AS n_deleted,
       count(judged.table_name) FILTER (day IS NULL OR day > run_day) AS n_kept
FROM wanted LEFT JOIN judged ON judged.table_name = name
GROUP BY run_day, name
