-- The thirteen tables that the purge deletes from.
SELECT unnest([
    'scan_batch', 'envelope', 'form', 'covering_letter', 'form_event', 'batch_event', 'image',
    'image_event', 'image_exception', 'image_comment', 'form_issue', 'attachment', 'entity_lock'
]) AS name
