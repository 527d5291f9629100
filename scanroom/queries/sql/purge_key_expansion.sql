WITH ${shared/purged}
SELECT batch_id, 'envelope' AS entity, envelope_id AS entity_id FROM purged_envelope
UNION SELECT batch_id, 'form', id FROM purged_form
UNION SELECT batch_id, 'letter', id FROM purged_letter
UNION SELECT batch_id, 'form_image', image FROM purged_form WHERE image IS NOT NULL
UNION SELECT batch_id, 'letter_image', image FROM purged_letter WHERE image IS NOT NULL
