-- The images that each batch uses, and whether it owns them.
SELECT DISTINCT batch_id, image, owns
FROM (
    SELECT form_envelope_id, form_image_id, true FROM form
    UNION ALL
    SELECT covering_letter_envelope_id, covering_letter_image_id, true FROM covering_letter
    UNION ALL
    SELECT form_envelope_id, image_id, false
    FROM linked_record JOIN form USING (form_id)
    WHERE source_table = 'attachment'
) AS used (envelope_id, image, owns)
JOIN envelope USING (envelope_id)
JOIN scan_batch ON batch_id = envelope_batch_id
WHERE image IS NOT NULL
