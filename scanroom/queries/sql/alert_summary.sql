SELECT check_name, n_findings, format(wording, n_findings) AS subject
FROM (
    SELECT 'stale_batches', count(*), 0, '{} batches still have status 1 after more than 30 days'
    FROM (${stale_batch_check})
    UNION ALL
    SELECT 'hung_batches', count(*), 0, '{} page indexes have waited too long to be loaded'
    FROM (${hung_batch_check})
    UNION ALL
    SELECT 'workflow_health', count(*), 0, '{} forms and folders need investigating'
    FROM (${workflow_health_check})
    UNION ALL
    SELECT 'backlog', n_batches, 50, '{} batches are waiting in Batches_DATA'
    FROM (${backlog_check})
    UNION ALL
    SELECT 'queue_overload', min(depth), 25,
           'The OCR queues hold ' || string_agg(depth, ' and ' ORDER BY queue) || ' batches'
    FROM (${ocr_queue_choice})
) AS measured (check_name, n_findings, tolerated, wording)
WHERE n_findings > tolerated
