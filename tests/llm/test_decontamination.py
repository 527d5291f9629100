"""Tests for the FM-index and benchmark contamination detection."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanroom.llm.decontamination import (
    remove_leaked_spans,
    drop_contaminated,
    find_leaks,
)
from scanroom.llm.fm_index import FmIndex
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, prose, table

SYMBOLS = st.integers(1, 4)
PASSAGE = "Which of these ten words is not like the nine others"


@settings(deadline=None, database=None, max_examples=300)
@given(
    text=st.lists(SYMBOLS, max_size=150),
    phrase=st.lists(SYMBOLS, min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FmIndex(np.array(text, int), alphabet=5, sample_rate=5)
    length = np.array([len(phrase)])
    [low], [high] = index.search(np.array(phrase), length, length)
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(low, high))) == expected


def make_benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def tokenize_words(text):
    matches = list(re.finditer("[0-9A-Za-z\x80-\U0010ffff]+", text or ""))
    return tuple(match[0].encode().lower() for match in matches), matches


def reference_leaks(text, items, window_words):
    windows = {}
    for item_id, item_text in items:
        words, _ = tokenize_words(item_text)
        for i in range(max(1, len(words) - window_words + 1) if words else 0):
            windows.setdefault(words[i : i + window_words], set()).add(item_id)
    (words, matches), hits, ids = tokenize_words(text), set(), set()
    for i in range(len(words)):
        for end in range(i + 1, min(len(words), i + window_words) + 1):
            if words[i:end] in windows:
                hits.update(range(i, end))
                ids |= windows[words[i:end]]
    starts = [matches[i].start() for i in sorted(hits) if i - 1 not in hits]
    ends = [matches[i].end() for i in sorted(hits) if i + 1 not in hits]
    return (
        len(words),
        len(hits),
        tuple(sorted(map(str, ids - {None}))),
        tuple(zip(starts, ends)),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_find_leaks_matches_brute_force_search(spark, sizes):
    rng = Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice("abcAé😀É") + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(rng.randrange(25))) for n in range(10, 60)),
    ]
    items = [(n % 12, random_text(rng.randrange(3, 9))) for n in range(15)]
    items += [(None, "ONE!"), (20, None), (21, "..."), (100, prose(4, 30_000)[-90:])]
    leaks = find_leaks(
        documents(spark, rows), make_benchmark(spark, items), window_words=4, **sizes
    )
    assert Counter(
        (*row[:3], tuple(row.item_ids), tuple(map(tuple, row.spans)))
        for row in leaks.collect()
    ) == Counter((doc_id, *reference_leaks(text, items, 4)) for doc_id, text in rows)


@pytest.mark.parametrize("size", [1, 5, 10])
def test_matches_full_windows_but_not_truncated_windows(spark, size):
    phrases = [[f"w{length}x{n}" for n in range(length)] for length in range(1, 25)]
    items = [(len(words), " ".join(words)) for words in phrases]
    ngrams = [
        words[i:][:n] for words in phrases for i in range(24) for n in (size - 1, size)
    ]
    rows = list(enumerate(map(" ".join, filter(None, ngrams))))
    leaks = find_leaks(
        documents(spark, rows), make_benchmark(spark, items), window_words=size
    )
    assert row_multiset(leaks, "doc_id", "n_words", "n_hit") == Counter(
        (doc_id, *reference_leaks(text, items, size)[:2]) for doc_id, text in rows
    )


def test_removes_contamination_without_matching_across_documents(spark):
    halves = [(2, PASSAGE[:24]), (3, PASSAGE[24:]), (None, None)]
    docs = documents(spark, [(1, f"Ünï: {PASSAGE.upper()}? Rest"), *halves]).coalesce(1)
    docs = docs.withColumn("n_chars", F.lit(-1))
    benchmark = make_benchmark(spark, [(1, PASSAGE)])
    clean_rows = row_multiset(docs.where("doc_id IS DISTINCT FROM 1"))
    assert row_multiset(drop_contaminated(docs, benchmark)) == clean_rows
    [changed_row] = row_multiset(remove_leaked_spans(docs, benchmark)) - clean_rows
    assert (changed_row[1], changed_row[-1]) == ("Ünï: \n? Rest", 12)
    assert row_multiset(
        drop_contaminated(docs, make_benchmark(spark, []))
    ) == row_multiset(docs)
