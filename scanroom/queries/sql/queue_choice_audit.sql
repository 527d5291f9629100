WITH stay AS (
    SELECT * FROM (${batch_stage_stays}) WHERE area IN ('Batches_HOTFOLDER', 'Batches_HOTFOLDER2')
),
arrival AS (
    SELECT stay.area, stay.entered,
           count(*) FILTER (waiting.area = stay.area)
               - count(*) FILTER (waiting.area <> stay.area) AS excess
    FROM stay
    LEFT JOIN stay AS waiting
           ON waiting.entered < stay.entered
          AND coalesce(waiting.left_at, 'infinity') >= stay.entered
    GROUP BY stay.area, stay.rel_path, stay.entered
)
SELECT area AS queue, entered::DATE AS arrival_day, count(*) AS n_arrivals,
       count(*) FILTER (excess > 0) AS n_to_deeper, max(excess) AS max_excess
FROM arrival
GROUP BY ALL
