WITH step (form_id, type_id, occurred) AS (
    SELECT DISTINCT form_event_form_id, form_event_type_id, form_event_occurred FROM form_event
),
pair AS (
    SELECT form_id, type_id AS from_type, lead(type_id) OVER in_order AS to_type,
           date_diff('second', occurred, lead(occurred) OVER in_order) AS seconds
    FROM step
    WHERE form_id IS NOT NULL AND type_id IS NOT NULL AND occurred IS NOT NULL
    WINDOW in_order AS (PARTITION BY form_id ORDER BY occurred, type_id)
)
SELECT from_type, to_type, count(*) AS n_transitions, count(DISTINCT form_id) AS n_forms,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM pair
WHERE to_type IS NOT NULL
GROUP BY from_type, to_type
