SELECT form_id,
       nullif(trim(form_barcode, ' '), '') AS barcode,
       form_barcode_date AS barcode_date,
       nullif(trim(batch_name, ' '), '') AS batch_name,
       concat(trim(form_barcode, ' '), ',', strftime(form_barcode_date, '%Y-%m-%d'), ',',
              trim(batch_name, ' ')) AS line
FROM (${shared/batch_forms})
JOIN form_status_type ON form_status_type_id = form_status
WHERE form_status = 17 AND NOT regexp_matches(batch_name, '(?s)^(EFS|SC|NI)..')
