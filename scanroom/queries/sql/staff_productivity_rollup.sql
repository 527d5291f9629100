WITH work (account_id, occurred, kind) AS (
    SELECT form_event_creator_id, form_event_occurred,
           CASE form_event_type_id WHEN 3 THEN 'identified' ELSE 'checked' END
    FROM form_event
    WHERE form_event_type_id IN (3, 5, 8, 19) AND form_event_form_id IS NOT NULL
    UNION ALL
    SELECT batch_event_creator_id, batch_event_occurred, 'stored'
    FROM batch_event
    WHERE batch_event_type_id = 6
),
at_each_grain AS (
    SELECT *, unnest(['account_month', 'account', 'month', 'total']) AS grain
    FROM work SEMI JOIN staff_account USING (account_id)
    WHERE occurred IS NOT NULL
)
SELECT grain,
       CASE WHEN grain LIKE 'account%' THEN account_id END AS account_id,
       CASE WHEN grain LIKE '%month' THEN date_trunc('month', occurred)::DATE END AS month_start,
       count(*) FILTER (kind = 'identified') AS n_identified,
       count(*) FILTER (kind = 'checked') AS n_checked,
       count(*) FILTER (kind = 'stored') AS n_stored,
       count(DISTINCT occurred::DATE) AS n_active_days
FROM at_each_grain
GROUP BY 1, 2, 3
