SELECT count(*) AS n_batches, count(*) > 50 AS breach
FROM (${shared/entries})
WHERE area = 'Batches_DATA' AND depth = 1 AND name NOT LIKE '.%'
