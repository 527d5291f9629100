WITH ${shared/scans},
member AS (
    SELECT batch_path, bypass, document.*
    FROM ready
    JOIN (${batch_page_bypass}) USING (batch_path)
    JOIN document ON document.top = ready.top AND starts_with(rel_path, batch_path || '/')
),
routed AS (${shared/member_routes})
SELECT * FROM routed
