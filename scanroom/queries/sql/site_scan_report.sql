SELECT ${shared/site} AS site, batch_id, batch_scanned, batch_name, batch_scan_person
FROM scan_batch
WHERE site <> 'other' AND batch_scanned > ${shared/now} - INTERVAL 24 HOURS
