SELECT trim(form_barcode, ' ') AS barcode,
       count(*) AS n_forms,
       count(*) FILTER (form_status = 8) AS n_accepted,
       count(DISTINCT envelope_batch_id) AS n_batches,
       min(form_id) AS first_form_id,
       max(form_id) AS last_form_id
FROM form LEFT JOIN envelope ON envelope_id = form_envelope_id
WHERE barcode <> ''
GROUP BY barcode
HAVING count(*) >= 2
