SELECT area, rel_path, entered, parts[-1] AS batch_name, left_at,
       date_diff('second', entered, left_at) AS stay_seconds
FROM (${shared/stays})
WHERE regexp_matches(parts[-1], '^(ENW|SC|NI)_')
