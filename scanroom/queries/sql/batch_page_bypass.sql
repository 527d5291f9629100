WITH ${shared/scans}
SELECT batch_path, batch_name,
       coalesce(scanner_folder, 'Batches_PRE_OCR') AS scanner_folder,
       greatest(max(pages), 1) AS max_pages,
       max_pages > 150 AS bypass
FROM ready LEFT JOIN (${parse_page_index}) USING (batch_name)
GROUP BY batch_path, batch_name, ready.scanner_folder
