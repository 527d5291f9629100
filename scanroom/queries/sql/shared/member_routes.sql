-- The route of each row of `member`, a document within a batch.
SELECT *, CASE reason WHEN 'ocr' THEN (FROM chosen) ELSE 'Batches_POST_OCR' END AS destination
FROM (
    SELECT batch_path, rel_path AS document_path, kind, CASE
        WHEN bypass THEN 'long_batch'
        WHEN by_kind THEN 'kind'
        WHEN by_size THEN 'oversized'
        WHEN EXISTS (
            SELECT 1
            FROM member AS around
            WHERE around.batch_path = member.batch_path AND (around.by_kind OR around.by_size)
              AND starts_with(member.rel_path, around.rel_path || '/')) THEN 'enclosed'
        ELSE 'ocr' END AS reason
    FROM member)
