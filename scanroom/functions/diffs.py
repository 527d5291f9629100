"""Order-sensitive diff of two lists of lines."""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "side": pa.string(),
            "line_no": pa.int32(),
            "line": pa.string(),
            "moved": pa.bool_(),
        }
    )
)


def diff_lines(old: Column, new: Column) -> Column:
    """Return the lines of two arrays that are not in their earliest longest common subsequence.

    Each edit has a `side` (`<` for old, `>` for new), a 1-based `line_no` on that side, the `line`,
    and a `moved` flag that is true when the same text also appears in the other side's edits.
    """

    @F.arrow_udf(from_arrow_type(_EDITS_TYPE))
    def diff_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for old_batch, new_batch in batches:
            yield pa.array(
                [
                    _compute_edits(a.as_py(), b.as_py())
                    for a, b in zip(old_batch, new_batch)
                ],
                _EDITS_TYPE,
            )

    return diff_udf(old, new)


def _compute_edits(old: list[str], new: list[str]) -> list[tuple]:
    removed = dict(enumerate(old))
    added = dict(enumerate(new))
    for old_idx, new_idx in find_lcs_pairs(old, new):
        del removed[old_idx], added[new_idx]
    moved = set(removed.values()) & set(added.values())
    sides = {"<": removed, ">": added}
    return [
        (side, idx + 1, line, line in moved)
        for side in sides
        for idx, line in sides[side].items()
    ]


def find_lcs_pairs(old: list[str], new: list[str]) -> Iterator[tuple[int, int]]:
    """Yield index pairs of the longest common subsequence (LCS) earliest in `old`, then `new`.

    Uses a bit-parallel DP table with one bit per pair of lines (Hyyrö, 2004). The row for a line
    of `old` has a 0 bit at each position in `new`, counted from the end, where the LCS length for
    the subsequent lines increases.
    """
    positions_by_line: dict[str, list[int]] = {}
    for idx, line in enumerate(new):
        positions_by_line.setdefault(line, []).append(idx)
    masks = {
        line: sum(1 << (len(new) - 1 - idx) for idx in positions)
        for line, positions in positions_by_line.items()
    }
    full_mask = (1 << len(new)) - 1
    dp_rows = [full_mask]
    for line in reversed(old):
        matches = dp_rows[-1] & masks.get(line, 0)
        dp_rows.append(((dp_rows[-1] + matches) | (dp_rows[-1] - matches)) & full_mask)

    def lcs_length(row: int, start: int) -> int:
        return (~row & full_mask >> start).bit_count()

    remaining, start = lcs_length(dp_rows.pop(), 0), 0
    for idx, line in enumerate(old):
        row, positions = dp_rows.pop(), positions_by_line.get(line, [])
        match_idx = bisect_left(positions, start)
        if (
            match_idx < len(positions)
            and lcs_length(row, positions[match_idx] + 1) == remaining - 1
        ):
            yield idx, positions[match_idx]
            remaining, start = remaining - 1, positions[match_idx] + 1
