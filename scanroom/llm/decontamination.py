"""Detect passages from evaluation benchmarks in training documents.

Each task processes its documents one shard at a time, builds an FM-index of the shard's words, and
searches it for every window of every benchmark item. The corpus is read once and never shuffled,
so cost stays linear in document length even if a third of the documents share a passage. Shard size
scales with the benchmark, so searching a shard doesn't cost much more than indexing it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.llm.batches import (
    ALPHANUMERIC,
    TokenizedTexts,
    bounded_slices,
    sizes_to_offsets,
    byte_to_char_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    split_words,
    to_struct_array,
    segment_sums,
    unpack_bytes,
)
from scanroom.llm.documents import replace_document_spans
from scanroom.llm.fm_index import FmIndex
from scanroom.llm.tasks import BROADCAST_BYTES, map_chunks, build_side_table

WINDOW_WORDS = 10

# Small shards are faster to index, while large ones amortize the search cost over more text.
MIN_SHARD_BYTES = 1 << 20
MAX_SHARD_BYTES = 8 << 20

# Index symbols: document separator, out-of-vocabulary word, and the shard's first vocabulary word.
_BOUNDARY, _ABSENT, _FIRST_WORD = 1, 2, 3
_LOCATE_BATCH_SIZE = 1 << 18

_LEAKS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def detect_text_leaks(
    text: Column | str,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
    block_bytes: int = BROADCAST_BYTES,
) -> Column:
    """Return a text's benchmark overlap as a struct of `n_words`, `n_hit`, `item_ids` and `spans`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. `benchmark` has
    `item_id` and `text` columns and is split into blocks of `block_bytes`. Every shard is searched
    against every block. `shard_bytes` defaults to about the benchmark size, clamped to 1-8 MB.
    Neither size affects the result.

    `n_hit` counts the words inside matched windows. Item ids are deduplicated and sorted as strings.
    Spans are the merged runs of matched words, in code points. Null document and benchmark texts
    have no words. An item with a null id still matches but is omitted from `item_ids`.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8
    build_windows = partial(_BenchmarkWindows, window_words=window_words)
    n_bytes, get_blocks = build_side_table(
        items, item_bytes, build_windows, block_bytes
    )
    shard_bytes = shard_bytes or min(max(n_bytes, MIN_SHARD_BYTES), MAX_SHARD_BYTES)

    def detect_shard_leaks(texts: pa.Array) -> pa.Array:
        return _Shard(texts).leaks(get_blocks())

    return map_chunks(text, detect_shard_leaks, _LEAKS_TYPE, limit=shard_bytes)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **settings: int) -> DataFrame:
    """Return `doc_id` and the fields of `detect_text_leaks` for every row.

    Rows with null or duplicate ids are included. Other columns are ignored. An empty benchmark
    matches nothing.
    """
    leaks = detect_text_leaks("text", benchmark, **settings)
    return docs.select("doc_id", leaks.alias("leaks")).select("doc_id", "leaks.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Filter out rows that contain a benchmark window. Null and empty texts are kept."""
    return docs.where(detect_text_leaks("text", benchmark, **settings)["n_hit"] == 0)


def remove_leaked_spans(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Replace each span of matched benchmark windows with a newline, keeping all rows."""
    return replace_document_spans(
        docs, detect_text_leaks("text", benchmark, **settings)["spans"], "\n"
    )


class _BenchmarkWindows:
    """The windows of a benchmark block, grouped by a shared *seed* of half a window.

    If a shard lacks a seed, its whole group is skipped, so most windows are pruned six at a time.
    """

    def __init__(self, items: pa.RecordBatch, window_words: int) -> None:
        self._vocabulary, self._codes, _, offsets = _tokenize(items["text"])
        self._item_ids = items["item_id"]
        self._starts = offsets[:-1]
        sizes = np.diff(offsets)
        self._lengths = np.minimum(sizes, window_words)
        self._last_window, self._slack = sizes - self._lengths, self._lengths // 2
        stride = self._slack + 1
        n_seeds = np.where(
            sizes > 0, (self._last_window + self._slack) // stride + 1, 0
        )
        self._seed_item = item_idx = parent_indices(n_seeds)
        self._seed_offset = (
            concat_ranges(np.zeros_like(n_seeds), n_seeds) * stride[item_idx]
        )
        self._seed_length = (self._lengths - self._slack)[item_idx]
        self._seed_end = self._starts[item_idx] + self._seed_offset + self._seed_length

    def found_in(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, list[set]]:
        """Return (first index row, count, length) and item ids for each distinct matched window."""
        codes = pc.index_in(self._vocabulary, vocabulary)
        symbols = pc.add(codes, _FIRST_WORD).fill_null(_ABSENT).to_numpy()[self._codes]
        low, high = index.search(symbols, self._seed_end, self._seed_length)
        item_idx, ends = self._around(
            self._seed_item[low < high], self._seed_offset[low < high]
        )
        low, high = index.search(symbols, ends, self._lengths[item_idx])
        matches = np.stack([low, high - low, self._lengths[item_idx]], axis=1)[
            low < high
        ].tolist()
        ids_by_window: dict[tuple, set] = {}
        for window, item_id in zip(
            matches, self._item_ids.take(item_idx[low < high]).to_pylist()
        ):
            ids_by_window.setdefault(tuple(window), set()).add(item_id)
        return np.array(list(ids_by_window), np.int64).reshape(-1, 3), list(
            ids_by_window.values()
        )

    def _around(
        self, item_idx: np.ndarray, seed_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and end offset of each window containing one of the given seeds."""
        first = np.maximum(seed_offsets - self._slack[item_idx], 0)
        n_windows = np.minimum(seed_offsets, self._last_window[item_idx]) - first + 1
        ends = concat_ranges(
            self._starts[item_idx] + first + self._lengths[item_idx], n_windows
        )
        return np.repeat(item_idx, n_windows), ends


class _Shard:
    """A batch of documents indexed as one sequence of word symbols, with a separator after each."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts, self._words = texts, _tokenize(texts)
        self._bounds = self._words.bounds + np.arange(len(texts) + 1)
        symbols = np.insert(
            self._words.codes + _FIRST_WORD, self._words.bounds[1:], _BOUNDARY
        )
        self._index = FmIndex(symbols, len(self._words.vocabulary) + _FIRST_WORD)

    def leaks(self, blocks: Iterable[_BenchmarkWindows]) -> pa.Array:
        coverage_deltas = np.zeros(self._bounds[-1] + 1, np.int64)
        item_ids: list[set[str]] = [set() for _ in range(len(self._texts))]
        for block in blocks:
            windows, window_item_ids = block.found_in(
                self._index, self._words.vocabulary
            )
            first_rows, counts, lengths = windows.T
            for batch in bounded_slices(counts, _LOCATE_BATCH_SIZE):
                window_idx = batch.start + parent_indices(counts[batch])
                starts = self._index.locate(
                    concat_ranges(first_rows[batch], counts[batch])
                )
                np.add.at(coverage_deltas, starts, 1)
                np.add.at(coverage_deltas, starts + lengths[window_idx], -1)
                for pair in np.unique(
                    self._doc_at(starts) * len(windows) + window_idx
                ).tolist():
                    item_ids[pair // len(windows)] |= window_item_ids[
                        pair % len(windows)
                    ]
        is_hit = np.cumsum(coverage_deltas[:-1]) > 0
        return to_struct_array(
            n_words=np.diff(self._words.bounds),
            n_hit=segment_sums(is_hit, self._bounds),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            spans=self._spans(is_hit),
        )

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, "right") - 1

    def _spans(self, is_hit: np.ndarray) -> pa.Array:
        words, (data, text_offsets) = self._words, unpack_bytes(self._texts)
        starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        doc_idx = self._doc_at(starts)
        first, last = starts - doc_idx, ends - doc_idx - 1
        last_bytes = pc.binary_length(words.vocabulary).to_numpy()[words.codes[last]]
        byte_offsets = [
            text_offsets[doc_idx],
            words.byte_starts[first],
            words.byte_starts[last] + last_bytes,
        ]
        doc_start, start, end = byte_to_char_offsets(data, np.stack(byte_offsets))
        n_spans = np.bincount(doc_idx, minlength=len(self._texts))
        return to_list_array(
            to_struct_array(start=start - doc_start, end=end - doc_start),
            sizes_to_offsets(n_spans),
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)
