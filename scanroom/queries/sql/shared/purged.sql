-- Common table expressions for everything that the purge removes.
purged_batch AS (
    SELECT batch_id
    FROM scan_batch
    WHERE batch_status_id = 6
      AND batch_processed_date::DATE < ${shared/now} - INTERVAL 30 DAYS
      AND NOT EXISTS (
          SELECT 1
          FROM envelope JOIN form ON form_envelope_id = envelope_id
          WHERE envelope_batch_id = batch_id AND form_status NOT IN (8, 10, 12))
),
${shared/cascade}
