-- The first feed line of each form that the ledger lacks.
SELECT *, concat_ws('_', batch_barcode, form_barcode, company_number, doc_type) AS item_name
FROM (${parse_review_feed})
WHERE form_barcode <> ''
  AND batch_barcode || '/' || form_barcode NOT IN (
      SELECT rel_path FROM file_listing WHERE area = 'ledger' AND is_dir)
QUALIFY row_number() OVER (PARTITION BY batch_barcode, form_barcode ORDER BY seq) = 1
