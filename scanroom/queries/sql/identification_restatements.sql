SELECT form_event_occurred::DATE AS event_day, account_username, count(*) AS n_events,
       count(*) FILTER (form_event_recorded > form_event_occurred::DATE + INTERVAL 36 HOURS)
           AS n_missed
FROM form_event JOIN staff_account ON account_id = form_event_creator_id
WHERE form_event_type_id = 3 AND form_event_form_id IS NOT NULL
  AND event_day < ${shared/now}::DATE
GROUP BY ALL
HAVING n_missed > 0
