SELECT area,
       count(*) FILTER (change_type = 'created' AND len(parts) = 1 AND rel_path NOT LIKE '.%')
           AS n_top_level,
       count(*) FILTER (change_type = 'created' AND regexp_matches(parts[-1], '^(ENW|SC|NI)_'))
           AS n_batch_folders
FROM (${shared/last_changes})
GROUP BY area
