WITH ${shared/scans},
member AS (
    SELECT batch_path, bypass, document.*
    FROM ready
    JOIN (${batch_page_bypass}) USING (batch_path)
    JOIN document ON document.top = ready.top AND starts_with(rel_path, batch_path || '/')
),
judged AS (
    SELECT member.bypass, bool_or(around.by_kind) AS by_kind, bool_or(around.by_size) AS by_size
    FROM member JOIN member AS around USING (batch_path)
    WHERE starts_with(member.rel_path || '/', around.rel_path || '/')
    GROUP BY batch_path, member.rel_path, member.bypass
),
setting AS (
    SELECT bits & 1 > 0 AS bypass_ocr, bits & 2 > 0 AS allow_batch_bypass,
           bits & 4 > 0 AS allow_doc_bypass, bits & 8 > 0 AS load_balance
    FROM range(16) AS numbers (bits)
),
skipped AS (
    SELECT *, (
        SELECT count(*)
        FROM judged
        WHERE bypass_ocr OR allow_batch_bypass AND bypass OR by_kind OR allow_doc_bypass AND by_size
    ) AS n_skipped
    FROM setting
)
SELECT bypass_ocr, allow_batch_bypass, allow_doc_bypass, load_balance,
       CASE WHEN bypass_ocr THEN 'Batches_POST_OCR'
            WHEN load_balance THEN (FROM chosen)
            ELSE 'Batches_HOTFOLDER2' END AS queue,
       (SELECT count(*) FROM judged) - n_skipped AS n_ocr,
       n_skipped
FROM skipped
