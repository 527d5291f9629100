SELECT batch_id,
       count(form_id) AS n_forms,
       count(*) FILTER (form_status NOT IN (8, 10, 12)) AS n_open_forms,
       CASE WHEN n_open_forms > 0 THEN 'blocked' ELSE 'purge' END AS verdict
FROM scan_batch
LEFT JOIN envelope ON envelope_batch_id = batch_id
LEFT JOIN form ON form_envelope_id = envelope_id
WHERE batch_status_id = 6 AND batch_processed_date::DATE < ${shared/now} - INTERVAL 30 DAYS
GROUP BY batch_id
