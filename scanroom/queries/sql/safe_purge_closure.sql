WITH RECURSIVE ${shared/purged},
uses AS (${shared/image_uses}),
need AS (
    SELECT DISTINCT a.batch_id, b.batch_id AS needed
    FROM uses a JOIN uses b USING (image)
    WHERE b.owns
),
reached (batch_id, hops) USING KEY (batch_id) AS (
    SELECT batch_id, 0 FROM scan_batch ANTI JOIN purged_batch USING (batch_id)
    UNION ALL
    SELECT DISTINCT needed, frontier.hops + 1
    FROM reached AS frontier
    JOIN need USING (batch_id)
    ANTI JOIN recurring.reached AS so_far ON so_far.batch_id = needed
)
SELECT batch_id, hops IS NOT NULL AS held, hops FROM purged_batch LEFT JOIN reached USING (batch_id)
