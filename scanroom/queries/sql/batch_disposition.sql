WITH ${shared/scans}
SELECT batch_path,
       count(*) FILTER (by_kind OR by_size) AS n_diverted,
       count(*) FILTER ((by_kind OR by_size) IS NOT TRUE AND scan.name NOT LIKE '.%') AS n_left,
       CASE n_left WHEN 0 THEN 'drop_empty' ELSE 'move' END AS disposition
FROM ready
LEFT JOIN scan ON parent = batch_path AND depth > 1 AND name <> 'batch.scanned'
LEFT JOIN document USING (rel_path)
GROUP BY batch_path
