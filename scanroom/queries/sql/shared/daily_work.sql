-- The identifications and storings that the productivity reports count.
SELECT report, occurred::DATE AS event_day, account_username
FROM (
    SELECT 'identification', form_event_creator_id, form_event_occurred
    FROM form_event
    WHERE form_event_type_id = 3 AND form_event_form_id IS NOT NULL
    UNION ALL
    SELECT 'storage', batch_event_creator_id, batch_event_occurred
    FROM batch_event
    WHERE batch_event_type_id = 6
      AND batch_event_creator_id IN (88, 126, 127, 128, 130, 269, 991, 1034, 1551, 1951)
) AS work (report, account_id, occurred)
JOIN staff_account USING (account_id)
