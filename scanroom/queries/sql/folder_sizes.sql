WITH entry AS (${shared/entries})
SELECT folder.area, folder.rel_path,
       count(file.rel_path) AS n_files,
       coalesce(sum(file.size_bytes), 0)::BIGINT AS n_bytes,
       max(file.mtime) AS newest_file
FROM entry AS folder
LEFT JOIN entry AS file
       ON file.area = folder.area AND file.top = folder.top AND NOT file.is_dir
      AND starts_with(file.rel_path, folder.rel_path || '/')
WHERE folder.is_dir
GROUP BY folder.area, folder.rel_path
