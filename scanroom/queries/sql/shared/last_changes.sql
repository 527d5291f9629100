-- The last event of every path.
SELECT *, string_split(rel_path, '/') AS parts
FROM file_event
WHERE change_type IN ('created', 'removed') AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area, rel_path ORDER BY event_time DESC, change_type DESC) = 1
