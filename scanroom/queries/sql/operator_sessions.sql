WITH marked AS (
    SELECT *, coalesce(form_event_occurred > lag(form_event_occurred) OVER in_order
                                             + INTERVAL 30 MINUTES, true) AS starts
    FROM form_event
    WHERE form_event_creator_id IS NOT NULL AND form_event_occurred IS NOT NULL
    WINDOW in_order AS (PARTITION BY form_event_creator_id ORDER BY form_event_occurred)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY form_event_creator_id ORDER BY form_event_occurred) AS session
    FROM marked
)
SELECT form_event_creator_id AS creator_id,
       min(form_event_occurred) AS started,
       max(form_event_occurred) AS ended,
       count(*) AS n_events,
       count(*) FILTER (form_event_type_id = 3) AS n_identified,
       count(DISTINCT form_event_form_id) AS n_forms
FROM numbered
GROUP BY form_event_creator_id, session
