WITH item AS (
    SELECT area, mtime, string_split(name, '_')[-1] AS doc_type
    FROM (${shared/entries})
    WHERE area IN ('Identified_Breach', 'Release', 'Work') AND is_dir AND depth = 1
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY list_position(['Identified_Breach', 'Release', 'Work'], area)) = 1
)
SELECT doc_type,
       count(*) FILTER (area = 'Work') AS n_pending,
       count(*) FILTER (area = 'Release') AS n_released,
       count(*) FILTER (area = 'Identified_Breach') AS n_breached,
       n_breached / nullif(n_released + n_breached, 0) AS breach_rate,
       min(mtime) FILTER (area = 'Work') AS oldest_pending
FROM item
GROUP BY doc_type
