SELECT batch_id, batch_name
FROM scan_batch
WHERE batch_status_id = 1 AND batch_scanned + INTERVAL 30 DAYS < ${shared/now}
