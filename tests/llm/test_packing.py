"""Tests for tokenization and best-fit decreasing sequence packing."""

import json
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.llm import packing
from scanroom.llm.batches import WordCache
from scanroom.llm.encoding import Encoder, resolve_tokenizer_path
from scanroom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    ids_to_bytes,
    reference_encode,
    tokenizer,
)

FRAGMENTS = [*"aB.,'s1!|×÷я_  \n\t\x1fé́  Σ😀", "<|endoftext|>", "'ll"]


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str(), with_spans=True)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=3
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokens, bounds = encoder(name).tokens(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        encoding, shift = reference_encode(name, text), sum(map(len, texts[:i]))
        expected = [
            [n, a + shift, b + shift]
            for n, (a, b) in zip(encoding.ids, encoding.offsets)
        ]
        assert tokens[bounds[i] : bounds[i + 1]].tolist() == expected


def test_encodes_full_text_when_tokenizer_does_not_support_splitting():
    config = json.loads(tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(config)).ids(pa.array(["Stop. Go, now"]), end_id=1)
    assert ids.tolist() == [*reference_encode(BYTE_TOKENIZER, " Stop. Go, now").ids, 1]


def test_word_cache_returns_correct_results_when_full():
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.string())

    word_cache = WordCache(to_uppercase, limit=9)
    for words in ("aab", "bca", "c"):
        assert word_cache(pa.array(words)).to_pylist() == list(words.upper())
    assert cache_misses == list("abcc")


def reference_best_fit(lengths, window):
    """Run best-fit decreasing one chunk at a time and return the sorted window fill levels."""
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max((fill for fill in fills if fill + length <= window), default=0)
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def get_window_fills(placements):
    """Return sorted fill levels from (sequence_id, offset, length) tuples, asserting no gaps."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None, database=None, max_examples=300)
@given(lengths=st.lists(st.integers(1, 16), max_size=80), window=st.integers(16, 33))
def test_packing_plan_matches_reference_best_fit_decreasing(lengths, window):
    placements = [
        (
            run.first_sequence + n // run.per_window,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run in packing.best_fit_decreasing(Counter(lengths), window)
        for n in range(run.n_pieces)
        for slot in [n % run.per_window]
    ]
    assert get_window_fills(placements) == reference_best_fit(lengths, window)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    chunks = packing.chunk_documents(
        documents(spark, EDGE_CASE_ROWS), resolve_tokenizer_path(BYTE_TOKENIZER), 1, 500
    )
    assigned = packing.assign_to_sequences(chunks, 500)
    sequences = dict(
        packing.assemble_sequences(assigned, 7, 500)
        .select("sequence_id", "ids")
        .collect()
    )
    rows, expected = assigned.collect(), Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*reference_encode(BYTE_TOKENIZER, text).ids, 1]
        for start in range(0, len(ids), 500):
            expected[
                doc_id, start, len(ids), ids_to_bytes(ids[start : start + 500])
            ] += 1
    assert expected == Counter(
        (
            r.doc_id,
            r.start,
            r.doc_tokens,
            sequences[r.sequence_id][4 * r.offset :][: 4 * r.length],
        )
        for r in rows
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert get_window_fills(placements) == reference_best_fit(
        [row.length for row in rows], 500
    )


def test_assignment_spreads_skewed_lengths_and_ignores_input_partitioning(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    length = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 31 + 1)
    chunks = spark.range(3000).withColumns(
        {"length": length, "rank": F.lit(0), "offset": F.lit(9)}
    )
    assigned = packing.assign_to_sequences(chunks, 32)
    assert max(row_multiset(assigned, F.spark_partition_id()).values()) < 3000 / 4
    assert row_multiset(assigned) == row_multiset(
        packing.assign_to_sequences(chunks.repartition(5), 32)
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(length, 0, length, ids_to_bytes([5] * length)) for length in (3, 4)]
    assigned = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = (
        packing.assemble_sequences(assigned, pad_id=9, window=8)
        .orderBy("n_tokens")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [5, 5, 5, 9, 9, 9, 9, 9],
        [5, 5, 5, 5],
    ]


def test_rejects_chunk_longer_than_window(spark):
    with pytest.raises(SettingsError, match="length"):
        packing.assign_to_sequences(spark.range(8, 10).toDF("length"), 8)
