-- The entries that a backup rule covers, with the days that they are kept.
SELECT *, CASE rule_name WHEN 'rescan' THEN 15 ELSE 28 END AS keep_days
FROM (
    SELECT *, CASE
        WHEN area IN ('Batches_DATA_BACKUP', 'Batches_PRE_OCR_BACKUP', 'Batches_POST_OCR_BACKUP')
             AND is_dir AND is_batch_named THEN 'backup'
        WHEN area = 'Batches_RESCAN' AND is_dir AND is_batch_named THEN 'rescan'
        WHEN area = 'Batches_HEADERS' AND ends_with(name, '.pdf') THEN 'header'
        END AS rule_name
    FROM (${shared/entries}))
WHERE rule_name IS NOT NULL
