WITH ${shared/schedule_files},
version (owner, text, weight) AS (
    SELECT owner, text, 1 FROM present SEMI JOIN saved USING (owner)
    UNION ALL
    SELECT owner, text, -1 FROM saved SEMI JOIN present USING (owner) WHERE number = n_saved
),
piece AS (
    SELECT owner, weight, unnest(CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS pieces FROM version)
)
SELECT owner, line,
       CASE WHEN sum(weight) > 0 THEN '>' ELSE '<' END AS side, abs(sum(weight))::BIGINT AS n_lines
FROM piece
GROUP BY owner, line
HAVING sum(weight) <> 0
