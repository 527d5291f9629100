WITH purged_batch AS (SELECT batch_id FROM scan_batch),
${shared/cascade}
SELECT table_name, n_deleted + n_kept AS n_rows, n_kept AS n_stranded
FROM (${shared/deletion_counts})
