WITH ${shared/scans},
member AS (
    SELECT batch_path, batch_name, rel_path, disposition, (
        SELECT around.name || substr(scan.rel_path, length(around.rel_path) + 1)
        FROM document AS around
        WHERE around.top = scan.top AND (by_kind OR by_size)
          AND starts_with(around.rel_path, batch_path || '/')
          AND starts_with(scan.rel_path || '/', around.rel_path || '/')
        ORDER BY length(around.rel_path)
        LIMIT 1) AS diverted_path
    FROM ready
    JOIN (${batch_disposition}) USING (batch_path)
    JOIN scan USING (top)
    WHERE starts_with(rel_path, batch_path || '/') AND rel_path <> batch_path || '/batch.scanned'
)
SELECT batch_path, rel_path,
       CASE WHEN diverted_path IS NOT NULL THEN 'Batches_POST_OCR'
            WHEN disposition = 'move' THEN (FROM chosen) END AS dest_area,
       CASE WHEN diverted_path IS NOT NULL THEN batch_name || '/' || diverted_path
            WHEN disposition = 'move' THEN batch_name || substr(rel_path, length(batch_path) + 1)
            END AS dest_path
FROM member
