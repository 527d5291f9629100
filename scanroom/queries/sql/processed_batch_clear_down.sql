WITH selected AS (
    SELECT area, top, parent AS rel_path
    FROM (${shared/entries})
    WHERE area IN ('Batches_DATA', 'Batches_POST_OCR') AND name = 'batch.processed' AND depth > 1
)
SELECT area, rel_path AS batch_path, n_below AS n_entries, bytes_below AS n_bytes
FROM (${shared/outermost_totals})
