WITH request AS (
    SELECT *,
           first_value(company_number) OVER in_order AS queued_company_number,
           first_value(doc_type) OVER in_order AS queued_doc_type
    FROM (${parse_review_feed})
    WHERE form_barcode <> ''
    WINDOW in_order AS (PARTITION BY batch_barcode, form_barcode ORDER BY seq)
)
SELECT batch_barcode, form_barcode, company_number, doc_type, min(seq) AS seq, count(*) AS n_lines,
       queued_company_number, queued_doc_type
FROM request
WHERE company_number <> queued_company_number OR doc_type <> queued_doc_type
GROUP BY ALL
