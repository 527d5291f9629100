-- Common table expressions for the scan area: its entries, ready batches and documents.
scan AS (SELECT * FROM (${shared/entries}) WHERE area = 'Batches_PRE_OCR'),
ready AS (
    SELECT top, parent AS batch_path, parts[-2] AS batch_name, parts[-3] AS scanner_folder
    FROM scan
    WHERE name = 'batch.scanned' AND depth > 1
),
document AS (
    SELECT top, rel_path, name, split_part(name, '_', 2) AS kind,
           kind IN ('ENVELOPE', 'COVLETT') AS by_kind,
           EXISTS (
               SELECT 1
               FROM scan AS image
               WHERE image.top = folder.top AND starts_with(image.rel_path, folder.rel_path || '/')
                 AND NOT image.is_dir AND ends_with(image.name, '.tif')
                 AND image.size_bytes > 8500000) AS by_size
    FROM scan AS folder
    WHERE is_dir AND contains(name, '_')
),
chosen AS (SELECT queue FROM (${ocr_queue_choice}) WHERE chosen)
