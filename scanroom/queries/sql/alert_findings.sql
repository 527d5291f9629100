SELECT check_name, item, coalesce(line, '') AS line
FROM (
    SELECT 'stale_batches', batch_id::VARCHAR, batch_name FROM (${stale_batch_check})
    UNION ALL
    SELECT 'hung_batches', rel_path, batch_folder FROM (${hung_batch_check})
    UNION ALL
    SELECT 'workflow_health', item, message FROM (${workflow_health_check})
    UNION ALL
    SELECT 'backlog', 'Batches_DATA', n_batches || ' batches in Batches_DATA' FROM (${backlog_check})
    UNION ALL
    SELECT 'queue_overload', queue, queue || ' count is ' || depth FROM (${ocr_queue_choice})
) AS found (check_name, item, line)
SEMI JOIN (${alert_summary}) USING (check_name)
