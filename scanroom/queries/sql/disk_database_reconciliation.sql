WITH folder AS (
    SELECT name AS batch_name, count(*) AS n_folders
    FROM (${shared/entries})
    WHERE is_dir AND is_batch_named
      AND area IN ('Batches_PRE_OCR', 'Batches_HOTFOLDER', 'Batches_HOTFOLDER2', 'Batches_DATA',
                   'Batches_POST_OCR', 'Batches_PROCESSING_FAILED')
    GROUP BY name
),
batch AS (
    SELECT batch_name, count(*) AS n_batches,
           bool_or(batch_status_id = 1) AS any_unloaded,
           bool_and(batch_status_id IS NOT DISTINCT FROM 6) AS all_finished
    FROM scan_batch
    WHERE regexp_matches(batch_name, '^(ENW|SC|NI)_')
    GROUP BY batch_name
)
SELECT batch_name,
       CASE WHEN batch.n_batches IS NULL THEN 'unknown'
            WHEN folder.n_folders IS NULL AND any_unloaded THEN 'lost'
            WHEN folder.n_folders > 0 AND all_finished THEN 'left_over' END AS finding,
       coalesce(folder.n_folders, 0) AS n_folders,
       coalesce(batch.n_batches, 0) AS n_batches
FROM folder FULL JOIN batch USING (batch_name)
WHERE finding IS NOT NULL
