WITH event (id, type_id, occurred) AS (
    SELECT form_event_form_id, form_event_type_id, form_event_occurred FROM form_event
),
started AS (
    SELECT form_id, batch_scanned AS scanned,
           (SELECT min(occurred) FROM event WHERE id = form_id AND type_id = 3) AS identified,
           (SELECT min(occurred) FROM event WHERE id = form_id AND type_id = 4) AS sent_to_qa
    FROM form
    LEFT JOIN envelope ON envelope_id = form_envelope_id
    LEFT JOIN scan_batch ON batch_id = envelope_batch_id
),
traced AS (
    SELECT *, (
        SELECT min(occurred)
        FROM event
        WHERE id = form_id AND type_id IN (5, 8, 19) AND occurred >= sent_to_qa) AS checked
    FROM started
)
SELECT *,
       date_diff('second', scanned, identified) AS identify_seconds,
       date_diff('second', sent_to_qa, checked) AS qa_seconds
FROM traced
