"""Tests for attributing tokens to sections and fields."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanroom.llm.encoding import resolve_tokenizer_path
from scanroom.llm.queries import BYTE_TOKENIZER
from scanroom.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_section_tokens,
    concat_fields_with_sections,
    line_sections,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    reference_encode,
    prose,
    table,
)

SECTIONS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
COUNT_COLUMNS = (
    "doc_id",
    "section",
    "n_tokens",
    "n_crossing",
    "doc_tokens",
    "unassigned_tokens",
)


def reference_counts(doc_id, text, spans, rule):
    """Compute the expected rows for one document by attributing each token individually."""
    offsets = reference_encode(BYTE_TOKENIZER, text).offsets
    assigned, crossing = Counter(), Counter()
    for start, end in offsets:
        overlaps = {
            n: min(end, b or 0) - max(start, a or 0) for n, (a, b) in enumerate(spans)
        }
        candidates = [n for n, overlap in overlaps.items() if overlap > 0]
        rank_key = {
            "majority": overlaps.get,
            "first": lambda n: -n,
            "last": lambda n: n,
        }[rule]
        section = max(candidates, key=rank_key, default=None)
        assigned[section] += 1
        crossing[section] += section is not None and overlaps[section] < end - start
    rows = [(n, assigned[n], crossing[n]) for n in range(len(spans))] or [
        (None, None, None)
    ]
    return [(doc_id, *row, len(offsets), assigned[None]) for row in rows]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_counts_for_arbitrary_sections_match_reference(spark, rule):
    rng = Random(0)
    rows = [(99, "no sections", None)]
    expected = [(99, None, None, None, 2, 2)]
    for doc_id, text in [
        *EDGE_CASE_ROWS[:-2],
        *enumerate(map(prose, range(20), [12] * 20)),
    ]:
        spans = [
            rng.choices([None, *range(-3, 70)], k=2) for _ in range(rng.randrange(7))
        ]
        rows.append((doc_id, text, [(None, *span) for span in spans]))
        expected += reference_counts(doc_id, text, spans, rule)
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), parts=SECTIONS_TYPE)
    counts = count_section_tokens(
        docs, F.col("parts"), resolve_tokenizer_path(BYTE_TOKENIZER), rule
    )
    assert row_multiset(counts, *COUNT_COLUMNS) == Counter(expected)


def test_line_token_counts_sum_to_document_totals_for_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(reference_encode(BYTE_TOKENIZER, text))
    counts = count_section_tokens(
        docs, line_sections("text"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert dict(counts.groupBy("doc_id").sum("n_tokens").collect()) == expected


def test_token_spanning_two_fields_is_assigned_by_largest_overlap(spark):
    posts = spark.sql(
        "SELECT 1 AS doc_id, 'An inter' AS title, 'national story' AS body"
    )
    text, sections = concat_fields_with_sections(
        {"title": "title", "note": F.lit(None), "body": "body"}, ""
    )
    counts = count_section_tokens(
        posts, sections, resolve_tokenizer_path(BYTE_TOKENIZER), text=text
    )
    assert list(
        row_multiset(counts, "name", "start", "end", "n_tokens", "n_crossing")
    ) == [
        ("title", 0, 8, 1, 0),
        ("note", 8, 8, 0, 0),
        ("body", 8, 22, 2, 1),
    ]
