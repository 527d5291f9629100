WITH daily AS (
    SELECT ${shared/site} AS site, batch_scanned::DATE AS scan_day,
           count(DISTINCT batch_id) AS n_batches, count(form_id) AS n_forms
    FROM scan_batch
    LEFT JOIN envelope ON envelope_batch_id = batch_id
    LEFT JOIN form ON form_envelope_id = envelope_id
    WHERE batch_scanned IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(n_forms)::BIGINT
    FROM daily AS week
    WHERE week.site = daily.site AND daily.scan_day - week.scan_day BETWEEN 0 AND 6) AS forms_7d
FROM daily
