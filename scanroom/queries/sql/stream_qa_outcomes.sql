WITH request AS (
    SELECT DISTINCT form_event_form_id AS form_id, form_event_occurred AS sent_to_qa
    FROM form_event
    WHERE form_event_type_id = 4 AND form_event_form_id IS NOT NULL
      AND form_event_occurred < ${shared/now} - INTERVAL 24 HOURS
)
SELECT form_id, sent_to_qa, form_event_occurred AS checked, form_event_type_id AS outcome_type
FROM request
LEFT JOIN form_event
       ON form_event_form_id = form_id AND form_event_type_id IN (5, 8, 19)
      AND form_event_occurred BETWEEN sent_to_qa AND sent_to_qa + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY form_id, sent_to_qa ORDER BY checked, outcome_type) = 1
