SELECT form_status,
       CASE WHEN batch_scanned IS NOT NULL
            THEN (greatest(${shared/now}::DATE - batch_scanned::DATE, 0) // 7)::INT END AS age_weeks,
       form_status_type_description AS description,
       count(*) AS n_forms,
       count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT batch_id) FILTER (
           batch_status_id = 6 AND batch_processed_date::DATE + 30 <= ${shared/now}::DATE
       ) AS n_blocked_batches
FROM (${shared/batch_forms})
LEFT JOIN form_status_type ON form_status_type_id = form_status
WHERE form_status NOT IN (8, 10, 12)
GROUP BY ALL
