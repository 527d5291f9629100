SELECT record_id,
       CASE lock_type_id WHEN 2 THEN 'form' ELSE 'letter' END AS entity,
       lock_entity_id AS entity_id,
       created_at AS locked_at,
       CASE WHEN form.form_id IS NULL AND covering_letter_id IS NULL THEN 'no_entity'
            WHEN form_status IN (8, 10, 12) THEN 'form_closed'
            WHEN created_at + INTERVAL 24 HOURS < ${shared/now} THEN 'expired' END AS finding
FROM linked_record
LEFT JOIN form ON form.form_id = CASE lock_type_id WHEN 2 THEN lock_entity_id END
LEFT JOIN covering_letter ON covering_letter_id = CASE lock_type_id WHEN 1 THEN lock_entity_id END
WHERE source_table = 'entity_lock' AND lock_type_id IN (1, 2) AND finding IS NOT NULL
