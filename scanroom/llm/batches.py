"""Arrow and numpy steps that several operators run inside their tasks.

Work is done in chunks of a few megabytes, so a task's memory depends on its longest text and not on
the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# Tables for `bytes.translate` that give 1 for the bytes of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`. A larger item is alone in one."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def chunks(
    batches: Iterable, column: str | None = None, limit: int = CHUNK_BYTES
) -> Iterator:
    """Cut arrays of texts, or record batches with a `column` of texts, to about `limit` bytes."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column] if column else batch).fill_null(0).to_numpy()
        )
        yield from (batch[part] for part in bounded_slices(sizes, limit))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts if they are laid end to end, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Each item's index, as many times as its size says."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges from `start` to below `start + size`, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values from each bound to the next."""
    sizes = np.diff(bounds)
    sums = np.zeros(len(sizes), np.result_type(values.dtype, np.int64))
    sums[sizes > 0] = np.add.reduceat(values, bounds[:-1][sizes > 0], dtype=sums.dtype)
    return sums


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their bounds. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_bytes(
    values: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The bytes of the values between each two bounds, as one binary or string each."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def to_list_array(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The values between each two bounds, as one list each."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.record_batch(fields).to_struct_array()


def byte_to_char_offsets(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Turn byte positions in UTF-8 into positions in code points."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return positions - np.searchsorted(continuations, positions)


class TokenizedTexts(NamedTuple):
    """The words of some texts. Those of text `i` are from `bounds[i]` to below `bounds[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    byte_starts: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Find the longest runs of word bytes, and code each by its place in their vocabulary."""
    data, bounds = unpack_bytes(texts)
    inside = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    is_first = inside.copy()
    is_first[1:] &= ~inside[:-1]
    text_starts = bounds[bounds < len(data)]
    is_first[text_starts] = inside[text_starts]
    letters = data[inside]
    word_bounds = np.append(np.flatnonzero(is_first[inside]), len(letters))
    coded = pack_bytes(letters, word_bounds, pa.string()).dictionary_encode()
    starts = np.flatnonzero(is_first)
    codes = coded.indices.to_numpy()
    return TokenizedTexts(
        coded.dictionary, codes, starts, np.searchsorted(starts, bounds)
    )


class WordCache:
    """Applies a costly function once per distinct word. It stops growing at `limit` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = 40 << 20
    ) -> None:
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        met = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        places = np.full(len(distinct), -1, np.int32)
        places[met[met >= 0]] = np.flatnonzero(met >= 0)
        unseen = distinct.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(unseen))
        values = pa.concat_arrays([self._values, self._compute(unseen)])
        if self._words.nbytes + self._values.nbytes < self._limit:
            self._words, self._values = pa.concat_arrays([self._words, unseen]), values
        return values.take(places[coded.indices.to_numpy()])
