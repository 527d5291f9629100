-- Common table expressions for everything that goes with the batches in `purged_batch`.
purged_envelope AS (
    SELECT batch_id, envelope_id FROM envelope JOIN purged_batch ON batch_id = envelope_batch_id
),
purged_form AS (
    SELECT batch_id, form_id AS id, form_image_id AS image
    FROM form JOIN purged_envelope ON envelope_id = form_envelope_id
),
purged_letter AS (
    SELECT batch_id, covering_letter_id AS id, covering_letter_image_id AS image
    FROM covering_letter JOIN purged_envelope ON envelope_id = covering_letter_envelope_id
),
lost_image AS (SELECT image FROM purged_form UNION SELECT image FROM purged_letter),
judged_record AS (
    SELECT *, coalesce(CASE
        WHEN source_table IN ('image_event', 'image_exception', 'image_comment')
            THEN image_id IN (SELECT image FROM purged_form)
        WHEN source_table = 'image' THEN image_id IN (SELECT image FROM lost_image)
        WHEN source_table = 'form_issue' THEN form_id IN (SELECT id FROM purged_form)
        WHEN source_table = 'attachment'
            THEN form_id IN (SELECT id FROM purged_form)
              OR image_id IN (SELECT image FROM purged_form)
        WHEN source_table = 'entity_lock'
            THEN lock_type_id = 2 AND lock_entity_id IN (SELECT id FROM purged_form)
              OR lock_type_id = 1 AND lock_entity_id IN (SELECT id FROM purged_letter)
        END, false) AS goes
    FROM linked_record
)
