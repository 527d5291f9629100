SELECT batch_barcode, form_barcode, bool_and(in_feed) AS is_new
FROM (
    SELECT batch_barcode, form_barcode, true AS in_feed
    FROM (${parse_review_feed})
    WHERE form_barcode <> ''
    UNION ALL
    SELECT top, name, false FROM (${shared/entries}) WHERE area = 'ledger' AND is_dir AND depth = 2)
GROUP BY batch_barcode, form_barcode
