WITH measured AS (
    SELECT queue, count(rel_path) AS depth
    FROM (VALUES ('Batches_HOTFOLDER'), ('Batches_HOTFOLDER2')) AS queues (queue)
    LEFT JOIN (${shared/entries}) ON area = queue AND is_batch_named
    GROUP BY queue
)
SELECT queue, depth,
       row_number() OVER (ORDER BY depth, queue DESC) = 1 AS chosen,
       bool_and(depth > 25) OVER () AS overloaded
FROM measured
