SELECT form_event_form_id AS form_id,
       form_event_occurred AS last_occurred,
       form_event_type_id AS last_type_id,
       form_event_creator_id AS last_creator_id,
       count(*) OVER (PARTITION BY form_id) AS n_events
FROM form_event
WHERE form_id IS NOT NULL AND last_type_id IS NOT NULL AND last_occurred IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY form_id
    ORDER BY last_occurred DESC, last_type_id DESC, last_creator_id DESC NULLS LAST) = 1
