WITH ${shared/scans},
marked AS (
    SELECT DISTINCT left(rel_path, -length('/batch.scanned')) AS batch_path
    FROM file_event
    WHERE area = 'Batches_PRE_OCR' AND change_type = 'created'
      AND ends_with(rel_path, '/batch.scanned')
),
member AS (
    SELECT batch_path, false AS bypass, document.*
    FROM marked
    JOIN document ON top = split_part(batch_path, '/', 1)
                 AND starts_with(rel_path, batch_path || '/')
),
routed AS (${shared/member_routes})
SELECT * EXCLUDE (kind) FROM routed
