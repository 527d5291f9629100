SELECT top AS rel_path, count(*) AS n_entries, sum(file_bytes)::BIGINT AS n_bytes
FROM (${shared/entries})
WHERE area = 'Release' AND left(top, 1) BETWEEN '1' AND '9'
GROUP BY top
HAVING min(depth) = 1
