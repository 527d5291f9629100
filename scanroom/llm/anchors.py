"""Hamming-distance similarity join on 64-bit fingerprints using anchor points.

Follows Afrati et al., "Fuzzy Joins Using MapReduce" (2012). Anchors are the codewords of a covering
code, so each fingerprint has a home anchor within the covering radius. Any fingerprint within a
threshold of it is then within radius plus threshold of that anchor. Fingerprints are replicated as
"visitors" to all anchors in that range, and each anchor compares its home fingerprints with its
visitors.

A single code over all 64 bits would need a replication factor of about 130,000 for a distance of 4.
The bits are therefore split into blocks, each with its own code and distance threshold. By the
pigeonhole principle, a matching pair can't exceed the threshold in every block, so none is missed.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.llm.batches import bounded_slices, concat_ranges
from scanroom.llm.expressions import nested_lit
from scanroom.operators.frames import union_all
from scanroom.operators.skew import salted_join
from scanroom.sinks.scratch import Materializer

COVERING_RADIUS = 1
TILE_ROWS = 512
EDGES_PER_TASK = 1_000_000

# Shuffling and sorting a row costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 100
_COMPARISON_BATCH_SIZE = 1 << 20


class BitBlock(NamedTuple):
    """A range of fingerprint bits, covered by a Hamming code lengthened to the block width."""

    bits: range
    threshold: int

    @property
    def n_syndromes(self) -> int:
        """The number of distinct syndromes. One in this many values is an anchor."""
        return 1 << ((len(self.bits) + 1).bit_length() - 1)

    @property
    def reach(self) -> int:
        """The maximum Hamming distance from a fingerprint to its anchors."""
        return COVERING_RADIUS + self.threshold

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost per fingerprint in comparisons, assuming a uniform distribution."""
        ball_size = sum(
            math.comb(len(self.bits), n_flips) for n_flips in range(self.reach + 1)
        )
        n_copies = ball_size / self.n_syndromes
        n_comparisons = ball_size * n_fingerprints / 2 ** len(self.bits)
        return n_copies * _COMPARISONS_PER_COPY + n_comparisons

    def value(self, fingerprint: Column) -> Column:
        """Mask the fingerprint to this block's bits."""
        return fingerprint.bitwiseAND(_bit_mask(self.bits))

    def ways_to_anchors(self, fingerprint: Column) -> Column:
        """Return XOR masks from the block value to each anchor within `reach`, home anchor first."""
        masks_by_syndrome: list[list[int]] = [[] for _ in range(self.n_syndromes)]
        for n_flips in range(self.reach + 1):
            for flipped_bits in combinations(self.bits, n_flips):
                masks_by_syndrome[
                    reduce(operator.xor, map(self._syndrome, flipped_bits), 0)
                ].append(_bit_mask(flipped_bits))
        syndrome = F.lit(0)
        for parity_bit in range(self.n_syndromes.bit_length() - 1):
            parity_mask = _bit_mask(
                bit for bit in self.bits if self._syndrome(bit) >> parity_bit & 1
            )
            syndrome += (
                F.bit_count(fingerprint.bitwiseAND(parity_mask)) % 2 * (1 << parity_bit)
            )
        return nested_lit(masks_by_syndrome, "array<array<bigint>>")[syndrome]

    def _syndrome(self, bit: int) -> int:
        """Return one bit's syndrome. Every nonzero syndrome occurs, so the covering radius is 1."""
        return bit % (self.n_syndromes - 1) + 1


def _bit_mask(bits) -> int:
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def split_into_blocks(max_distance: int, n_blocks: int) -> list[BitBlock]:
    """Split the bits so that exceeding every block's threshold implies exceeding `max_distance`."""
    bounds = list(
        accumulate((len(range(n, 64, n_blocks)) for n in range(n_blocks)), initial=0)
    )
    return [
        BitBlock(
            range(bounds[n], bounds[n + 1]),
            len(range(n, max_distance + 1, n_blocks)) - 1,
        )
        for n in range(n_blocks)
    ]


def choose_cheapest_blocks(max_distance: int, n_fingerprints: int) -> list[BitBlock]:
    """Return the block split with the lowest estimated cost.

    Fewer, wider blocks need more replication but fewer comparisons. All splits find the same pairs.
    """
    candidates = (
        split_into_blocks(max_distance, n) for n in range(1, max_distance // 2 + 2)
    )
    return min(
        candidates,
        key=lambda blocks: sum(block.cost(n_fingerprints) for block in blocks),
    )


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    blocks: list[BitBlock],
    materialize: Materializer,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges spanning the components of distinct `fingerprint`s within `max_distance`.

    Skewed anchors are split into tiles of about `tile_rows` home rows by `tile_rows` visitor rows.
    Tasks emit a spanning forest of their matches rather than all pairs in a cluster, which
    preserves the connected components.
    """
    assignments_df = union_all(
        _assign_anchors(fingerprints_df, block_idx, block)
        for block_idx, block in enumerate(blocks)
    )
    skewed_anchors_df = (
        assignments_df.groupBy("anchor")
        .agg(
            F.ceil(F.count_if("is_home") / tile_rows).alias("home_shares"),
            F.ceil(F.count("*") / tile_rows).alias("visitor_shares"),
        )
        .where(F.col("visitor_shares") > 1)
    )
    joined_df = salted_join(
        assignments_df, materialize(skewed_anchors_df), ["anchor"], "left"
    ).fillna(1)
    n_home_buckets = F.col("home_shares")
    n_visitor_buckets = F.col("visitor_shares")
    copy_idx = F.col("copy")
    n_copies = n_home_buckets + F.when(F.col("is_home"), n_visitor_buckets).otherwise(0)
    replicated_df = joined_df.where(n_home_buckets > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )
    is_home_copy = copy_idx >= n_home_buckets
    fingerprint_hash = F.xxhash64("fingerprint")
    home_bucket = F.when(
        is_home_copy, F.pmod(fingerprint_hash, n_home_buckets)
    ).otherwise(copy_idx)
    visitor_bucket = F.when(is_home_copy, copy_idx - n_home_buckets).otherwise(
        F.pmod(fingerprint_hash, n_visitor_buckets)
    )
    tile_id = F.xxhash64("anchor", home_bucket, visitor_bucket)
    return (
        replicated_df.select(
            tile_id.alias("tile"), "fingerprint", is_home_copy.alias("is_home")
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_compare_within_tiles, max_distance=max_distance),
            "node long, root long",
        )
    )


def contract_edges(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce a `find_spanning_edges` table to fewer edges and shorter paths, preserving components.

    The same edge is found in many tiles. Contracting about `edges_per_task` edges at a time into
    star graphs saves much of the work in the connected-components iterations, each of which costs
    several shuffles.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while sum(map(len, buffer)) < edges_per_task and (
                batch := next(batches, None)
            ):
                buffer.append(batch)
            yield _to_star_edges(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )

    return edges_df.coalesce(1 + edges_df.count() // edges_per_task).mapInArrow(
        contract_partition, edges_df.schema
    )


def _assign_anchors(
    fingerprints_df: DataFrame, block_idx: int, block: BitBlock
) -> DataFrame:
    """Assign fingerprints to hashed anchor ids. Hash collisions only add extra comparisons."""
    fingerprint = F.col("fingerprint")
    masks_df = fingerprints_df.select(
        fingerprint,
        F.posexplode(block.ways_to_anchors(fingerprint)).alias("nth", "way"),
    )
    anchor = F.xxhash64(
        F.lit(block_idx), block.value(fingerprint).bitwiseXOR(F.col("way"))
    )
    return masks_df.select(
        anchor.alias("anchor"), fingerprint, (F.col("nth") == 0).alias("is_home")
    )


def _compare_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tile_ids, fingerprints, is_home = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        home_fingerprints = fingerprints[is_home]
        visitor_fingerprints = fingerprints[~is_home]
        starts = np.searchsorted(tile_ids[~is_home], tile_ids[is_home])
        counts = (
            np.searchsorted(tile_ids[~is_home], tile_ids[is_home], "right") - starts
        )
        for chunk in bounded_slices(counts, _COMPARISON_BATCH_SIZE):
            left = np.repeat(home_fingerprints[chunk], counts[chunk])
            right = visitor_fingerprints[concat_ranges(starts[chunk], counts[chunk])]
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            # A matching pair is compared at both home anchors, so one direction is enough.
            is_match = (distance <= max_distance) & (left < right)
            if is_match.any():
                yield _to_star_edges(left[is_match], right[is_match])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile is split across a batch boundary."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        buffer = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from buffer


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
