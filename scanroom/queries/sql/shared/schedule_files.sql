-- Common table expressions for the current schedules and their numbered versions.
schedule AS (
    SELECT top AS owner, name, rel_path, mtime, coalesce(file_text, '') AS text
    FROM (${shared/entries})
    WHERE area = 'schedules' AND NOT is_dir AND depth = 2
),
present AS (SELECT * FROM schedule WHERE name = 'current'),
saved AS (
    SELECT *,
           row_number() OVER (PARTITION BY owner ORDER BY mtime, rel_path) AS number,
           count(*) OVER (PARTITION BY owner) AS n_saved
    FROM schedule
    WHERE starts_with(name, 'bak.')
)
