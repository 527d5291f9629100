WITH ${shared/schedule_files},
holding AS (SELECT DISTINCT owner, number, unnest(string_split(text, chr(10))) AS line FROM saved),
run AS (
    SELECT owner, line, min(number) AS first_number, max(number) AS last_number
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY owner, line ORDER BY number) AS island
        FROM holding
        WHERE line <> '')
    GROUP BY owner, line, island
)
SELECT run.owner, line, first_number::INT AS first_version,
       opening.mtime AS valid_from, closing.mtime AS valid_to
FROM run
JOIN saved AS opening ON opening.owner = run.owner AND opening.number = first_number
LEFT JOIN saved AS closing ON closing.owner = run.owner AND closing.number = last_number + 1
