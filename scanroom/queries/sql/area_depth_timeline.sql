WITH stay AS (${batch_stage_stays}),
hourly AS (
    SELECT area, date_trunc('hour', moment)::TIMESTAMP AS hour_start,
           count(*) FILTER (arrives) AS n_arrived, count(*) FILTER (NOT arrives) AS n_left
    FROM (
        SELECT area, entered AS moment, true AS arrives FROM stay
        UNION ALL
        SELECT area, left_at, false FROM stay WHERE left_at IS NOT NULL)
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*)
    FROM stay
    WHERE stay.area = hourly.area AND entered < hour_start + INTERVAL 1 HOUR
      AND coalesce(left_at, 'infinity') >= hour_start + INTERVAL 1 HOUR) AS depth
FROM hourly
