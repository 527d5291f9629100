-- The forms whose envelope and batch exist.
SELECT form.*, scan_batch.*
FROM form
JOIN envelope ON envelope_id = form_envelope_id
JOIN scan_batch ON batch_id = envelope_batch_id
