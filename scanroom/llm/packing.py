"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Chunks of equal length
are interchangeable, so the packing plan is computed from a length histogram whose size is
independent of the corpus size. Spark then ranks the chunks and assigns each a position by rank.
The result matches a single-machine run regardless of how the input is partitioned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.llm.batches import chunks, parent_indices, pack_bytes, concat_ranges
from scanroom.llm.documents import select_id_and_text
from scanroom.llm.encoding import TOKEN_ID_DTYPE, broadcast_encoder
from scanroom.llm.expressions import nested_lit
from scanroom.sinks.scratch import materialize

CONTEXT_LENGTH = 2048

# Approximate number of equal-sized ranking groups. Common lengths span several to avoid skew.
_RANK_GROUPS = 16_384


def chunk_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into full windows plus a remainder.

    Each chunk has `doc_id`, `start` within the document, `length`, `doc_tokens` and `ids`. Every
    row is treated as a separate document, even with a null or duplicate id. Null or empty text
    produces only `eos_id`. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            ids, doc_offsets = get_encoder().ids(batch["text"], eos_id)
            doc_tokens = np.diff(doc_offsets)
            n_chunks = -(-doc_tokens // window)
            doc_idx = parent_indices(n_chunks)
            starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * window
            chunk_offsets = np.append(doc_offsets[doc_idx] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": pack_bytes(ids, chunk_offsets),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def assign_to_sequences(
    doc_chunks: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`. Its `length` must be from 1 to `window`.

    Sequences are numbered from 0 and filled without gaps. Existing `sequence_id` and `offset`
    columns are replaced and all others are preserved. Length ties are broken by row hash, duplicate
    rows are placed separately, and empty input produces no sequences.
    """
    doc_chunks = materialize(doc_chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    length_counts = dict(doc_chunks.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise SettingsError(f"every piece needs a length from 1 to {window}")
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = [
        placement._asdict() for placement in best_fit_decreasing(length_counts, window)
    ]
    placements_df = F.broadcast(
        doc_chunks.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))
    )
    local_rank = F.col("rank") - F.col("first_rank")
    sequence_idx = F.call_function("div", local_rank, F.col("per_window"))
    chunk_idx = local_rank % F.col("per_window")
    return (
        _rank_by_length(doc_chunks, length_counts, window)
        .join(placements_df, "length")
        .where((local_rank >= 0) & (local_rank < F.col("n_pieces")))
        .select(
            "piece.*",
            (F.col("first_sequence") + sequence_idx).alias("sequence_id"),
            (F.col("first_offset") + chunk_idx * F.col("length")).alias("offset"),
        )
    )


def assemble_sequences(
    assigned_chunks: DataFrame,
    pad_id: int,
    window: int = CONTEXT_LENGTH,
    pad_powers_of_two: bool = False,
) -> DataFrame:
    """Concatenate chunks into sequences with `sequence_id`, `n_tokens`, chunk `offsets` and `ids`.

    Sequences are padded to `window`. Those with a power-of-two length can be batched unpadded with
    others of the same length, so they are padded only if `pad_powers_of_two` is set.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.col("n_tokens")
    needs_padding = (F.bit_count(n_tokens) > 1) | F.lit(pad_powers_of_two)
    n_pad_bytes = (
        F.when(needs_padding, window - n_tokens).otherwise(0) * TOKEN_ID_DTYPE.itemsize
    )
    padding = F.substring(
        F.lit(np.full(window, pad_id, TOKEN_ID_DTYPE).tobytes()),
        F.lit(1),
        n_pad_bytes.cast("int"),
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.offset").alias("offsets"),
            F.concat(ids, padding).alias("ids"),
        )
    )


def _rank_by_length(
    doc_chunks: DataFrame, length_counts: Mapping[int, int], window: int
) -> DataFrame:
    """Rank chunks from 0 by descending length, collecting only group sizes to the driver."""
    n_chunks = max(1, sum(length_counts.values()))
    groups_per_length = [
        math.ceil(length_counts.get(window - gap, 0) * _RANK_GROUPS / n_chunks)
        for gap in range(window)
    ]
    gap = (window - F.col("length")).cast("int")
    first_group = nested_lit(
        list(accumulate(groups_per_length, initial=0)), "array<int>"
    )[gap]
    salt = F.pmod(F.col("tie"), nested_lit(groups_per_length, "array<int>")[gap])
    salted_df = doc_chunks.select(
        F.struct("*").alias("piece"),
        "length",
        F.xxhash64(*doc_chunks.drop("ids").columns).alias("tie"),
    ).withColumn("group", (first_group + salt).cast("int"))
    group_sizes = dict(salted_df.groupBy("group").count().collect())
    first_ranks = accumulate(
        (group_sizes.get(group, 0) for group in range(sum(groups_per_length))),
        initial=0,
    )
    rank_in_group = (
        F.row_number().over(Window.partitionBy("group").orderBy("tie", "piece")) - 1
    )
    return salted_df.withColumn(
        "rank",
        nested_lit(list(first_ranks), "array<bigint>")[F.col("group")] + rank_in_group,
    )


class Placement(NamedTuple):
    """Maps consecutively ranked chunks of one length to consecutive, equally full windows."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Ranges of windows indexed by remaining capacity, backed by a max segment tree."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, capacity: int, windows: range) -> None:
        """Register windows that each have room for `capacity` more tokens."""
        if capacity and windows:
            self._runs[capacity].append(windows)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range with the smallest capacity that fits `length`. Such a range must exist."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        windows = self._runs[capacity].pop()
        self._update(capacity)
        return capacity, windows

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], window: int
) -> Iterator[Placement]:
    """Pack `length_counts[length]` chunks of each length, longest first, into best-fit windows.

    A window that receives a chunk remains the best fit until it has no room for another, so whole
    ranges of windows are filled at once. Each length adds at most two ranges, so the plan size is
    bounded by the window size alone.
    """
    open_windows, rank = OpenWindows(window), 0
    open_windows.add(window, range(sum(length_counts.values())))
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            capacity, windows = open_windows.take_tightest(length)
            per_window = min(capacity // length, remaining)
            used = windows[: remaining // per_window]
            open_windows.add(capacity, windows[len(used) :])
            open_windows.add(capacity - per_window * length, used)
            yield Placement(
                length,
                rank,
                per_window * len(used),
                used.start,
                per_window,
                window - capacity,
            )
            rank = rank + per_window * len(used)
            remaining = remaining - per_window * len(used)
