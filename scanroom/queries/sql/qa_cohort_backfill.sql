WITH cohort AS (
    SELECT DISTINCT form_event_occurred::DATE AS cohort_day, form_event_form_id
    FROM form_event
    WHERE form_event_type_id = 4 AND form_event_occurred IS NOT NULL
)
SELECT cohort_day, account_id, account_username, count(*) AS n_events
FROM cohort
JOIN form_event USING (form_event_form_id)
JOIN staff_account ON account_id = form_event_creator_id
WHERE form_event_type_id IN (5, 8, 19)
GROUP BY ALL
