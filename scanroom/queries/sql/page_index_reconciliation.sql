WITH ${shared/scans},
indexed AS (
    SELECT batch_path, folder, max(pages) AS max_pages, count(DISTINCT pages) AS n_counts
    FROM ready JOIN (${parse_page_index}) USING (batch_name)
    GROUP BY ALL
),
on_disk AS (
    SELECT batch_path, name AS folder, is_dir FROM ready JOIN scan ON parent = batch_path
    WHERE is_dir AND depth > 1
)
SELECT batch_path, folder,
       CASE WHEN is_dir IS NULL THEN 'not_on_disk'
            WHEN n_counts IS NULL THEN 'not_indexed'
            WHEN n_counts > 1 THEN 'conflict' END AS finding,
       max_pages
FROM indexed FULL JOIN on_disk USING (batch_path, folder)
WHERE finding IS NOT NULL
