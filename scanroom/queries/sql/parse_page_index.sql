WITH line AS (
    SELECT top AS batch_name,
           generate_subscripts(string_split(file_text, chr(10)), 1)::INT AS line_no,
           unnest(string_split(file_text, chr(10))) AS text
    FROM (${shared/entries})
    WHERE area = 'Batches_DATA' AND NOT is_dir AND depth = 2 AND name = 'docinfo.txt'
),
split AS (SELECT *, regexp_split_to_array(trim(text, ' ' || chr(9)), '[ \t]+') AS words FROM line)
SELECT batch_name, line_no, words[1] AS folder, try_cast(rtrim(words[2], chr(13)) AS BIGINT) AS pages
FROM split
WHERE regexp_full_match(words[2], '[0-9]{1,18}\r?') AND len(words) = 2
