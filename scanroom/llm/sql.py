"""DuckDB statements that restate a query in another way, for the tests to compare it with."""

BENCHMARK_LEAKS_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) AS texts (is_item, id, text)
),
item_window AS (
    SELECT id AS item_id, least(10, len(words)) AS size,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
),
doc_window AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM item_window) WHERE NOT is_item
),
hit AS (
    SELECT doc_id, list(DISTINCT place) AS places,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT *, unnest(range(first, first + size)) AS place
          FROM doc_window NATURAL JOIN item_window)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
       coalesce(len([p FOR p IN places IF NOT list_contains(places, p - 1)]), 0) AS n_spans
FROM worded LEFT JOIN hit ON doc_id = id
WHERE NOT is_item
"""
