WITH RECURSIVE uses AS (${shared/image_uses}),
link AS (SELECT DISTINCT a.batch_id, b.batch_id AS other FROM uses a JOIN uses b USING (image)),
labelled (batch_id, group_id) USING KEY (batch_id) AS (
    SELECT batch_id, batch_id FROM scan_batch
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM labelled AS changed
    JOIN link USING (batch_id)
    JOIN recurring.labelled AS so_far ON so_far.batch_id = other
    WHERE changed.group_id < so_far.group_id
    GROUP BY other
)
SELECT batch_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
