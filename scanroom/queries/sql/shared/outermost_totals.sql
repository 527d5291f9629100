-- The rows of `selected` that lie below no other, with the totals of what is below them.
SELECT area, rel_path,
       count(inside.path) AS n_below, coalesce(sum(inside.file_bytes), 0)::BIGINT AS bytes_below
FROM selected
LEFT JOIN (
    SELECT area AS in_area, top AS in_top, rel_path AS path, file_bytes FROM (${shared/entries})
) AS inside ON in_area = area AND in_top = top AND starts_with(path, rel_path || '/')
WHERE NOT EXISTS (
    SELECT 1
    FROM selected AS around
    WHERE around.area = selected.area AND around.top = selected.top
      AND starts_with(selected.rel_path, around.rel_path || '/'))
GROUP BY area, rel_path
