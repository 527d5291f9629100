SELECT rel_path, entered AS arrived, coalesce(parts[-2], area) AS batch_folder
FROM (${shared/stays})
WHERE area = 'Batches_DATA' AND parts[-1] = 'docinfo.txt'
  AND entered + INTERVAL 120 MINUTES < least(left_at, ${shared/now})
