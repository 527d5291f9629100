WITH attributed AS (
    SELECT form_event_type_id AS type_id, (
        SELECT form_event_creator_id
        FROM form_event AS earlier
        WHERE earlier.form_event_form_id = outcome.form_event_form_id
          AND earlier.form_event_type_id = 3
          AND earlier.form_event_creator_id IS NOT NULL
          AND earlier.form_event_occurred <= outcome.form_event_occurred
        ORDER BY earlier.form_event_occurred DESC, earlier.form_event_creator_id
        LIMIT 1) AS account_id
    FROM form_event AS outcome
    WHERE form_event_type_id IN (5, 8, 19)
)
SELECT account_id, account_username,
       count(*) FILTER (type_id = 5) AS n_type_5,
       count(*) FILTER (type_id = 8) AS n_type_8,
       count(*) FILTER (type_id = 19) AS n_type_19
FROM attributed LEFT JOIN staff_account USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
