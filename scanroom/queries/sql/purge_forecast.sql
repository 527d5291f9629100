WITH batch AS (
    SELECT greatest(batch_processed_date::DATE + 30, ${shared/now}::DATE) AS due_day,
           coalesce(bool_or(form_status NOT IN (8, 10, 12)), false) AS blocked,
           count(DISTINCT form_id) AS n_forms,
           count(form_event_form_id) AS n_events
    FROM scan_batch
    LEFT JOIN envelope ON envelope_batch_id = batch_id
    LEFT JOIN form ON form_envelope_id = envelope_id
    LEFT JOIN form_event ON form_event_form_id = form_id
    WHERE batch_status_id = 6 AND batch_processed_date IS NOT NULL
    GROUP BY batch_id, batch_processed_date
)
SELECT due_day, blocked, count(*) AS n_batches,
       sum(n_forms)::BIGINT AS n_forms, sum(n_events)::BIGINT AS n_form_events
FROM batch
GROUP BY due_day, blocked
