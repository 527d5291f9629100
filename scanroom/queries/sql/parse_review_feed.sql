WITH line AS (
    SELECT seq, CASE WHEN ends_with(line_text, ' ') THEN left(line_text, -1) ELSE line_text END AS text
    FROM review_feed_line
)
SELECT seq,
       words[1] AS batch_barcode,
       words[least(2, len(words))] AS form_barcode,
       words[least(3, len(words))] AS company_number,
       words[-1] AS doc_type
FROM (SELECT seq, string_split(replace(text, ' ', ':'), ':') AS words FROM line WHERE text <> '')
