-- Every stay of a path in an area.
WITH change AS (
    SELECT DISTINCT area, rel_path, change_type, event_time
    FROM file_event
    WHERE event_time IS NOT NULL
),
closing AS (
    SELECT area, rel_path, event_time, (
        SELECT min(later.event_time)
        FROM change AS later
        WHERE (later.area, later.rel_path, later.change_type) = (c.area, c.rel_path, 'removed')
          AND later.event_time >= c.event_time) AS left_at
    FROM change AS c
    WHERE change_type = 'created'
)
SELECT area, rel_path, string_split(rel_path, '/') AS parts, min(event_time) AS entered, left_at
FROM closing
GROUP BY area, rel_path, left_at
