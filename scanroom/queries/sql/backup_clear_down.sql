WITH selected AS (SELECT * FROM (${shared/expiring}) WHERE age_days > keep_days)
SELECT area, rel_path, rule_name, n_below + 1 AS n_entries, bytes_below + file_bytes AS n_bytes
FROM selected JOIN (${shared/outermost_totals}) USING (area, rel_path)
