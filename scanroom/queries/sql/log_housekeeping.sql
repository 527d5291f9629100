SELECT rel_path, age_days, size_bytes
FROM (${shared/entries})
WHERE area = 'logs' AND NOT is_dir AND depth > 1 AND ends_with(name, 'log') AND age_days > 90
  AND top IN ('backup-clear-down', 'batch-clear-down', 'clear-failed-flags', 'file-loader',
              'monitoring', 'move-scan-files')
