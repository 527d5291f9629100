WITH marker AS (
    SELECT DISTINCT parts[1] AS batch_name, parts[2] AS name, event_time
    FROM (SELECT *, string_split(rel_path, '/') AS parts FROM file_event)
    WHERE area IN ('Batches_DATA', 'Batches_POST_OCR') AND change_type = 'created'
      AND event_time IS NOT NULL AND len(parts) = 2
),
failing AS (
    SELECT batch_name, count(*) AS n_failures,
           min(event_time) AS first_failed, max(event_time) AS last_failed
    FROM marker
    WHERE name = 'batch.failed'
    GROUP BY batch_name
)
SELECT *, EXISTS (
    SELECT 1
    FROM marker
    WHERE marker.batch_name = failing.batch_name AND name = 'batch.processed'
      AND event_time >= last_failed) AS recovered
FROM failing
WHERE n_failures >= 2
