-- The file listing, with the parts of each path.
SELECT *,
       string_split(rel_path, '/') AS parts,
       len(parts) AS depth,
       parts[1] AS top,
       parts[-1] AS name,
       coalesce(array_to_string(parts[:-2], '/'), '') AS parent,
       regexp_matches(parts[-1], '^(ENW|SC|NI)_') AS is_batch_named,
       CASE WHEN is_dir THEN 0 ELSE size_bytes END AS file_bytes,
       (epoch_us(${shared/now}) - epoch_us(mtime)) // 86400000000 AS age_days
FROM file_listing
