"""Tests for SimHash fingerprints and anchor-point near-duplicate detection."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from scanroom.llm import anchors
from scanroom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from scanroom.operators.graphs import connected_components
from scanroom.sinks.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, prose

LONG_TEXT = prose(7, 3000)
ROWS = [
    *EDGE_CASE_ROWS,
    (20, LONG_TEXT),
    (21, LONG_TEXT.upper()),
    (19, f"{LONG_TEXT} one more"),
    (None, LONG_TEXT),
]


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    majority = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_pairs(hashes, distance):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    ("distance", "n_blocks", "tile_rows"), [(4, 3, 5), (4, 2, 512), (1, 1, 3)]
)
def test_anchor_components_match_all_pairs_comparison(
    spark, distance, n_blocks, tile_rows
):
    rng = Random(distance)
    hashes = {0, -1, *(1 << bit for bit in range(40))}
    for _ in range(300):
        centre = rng.getrandbits(64)
        for n_flips in (0, distance + rng.randrange(2)):
            hashes.add(
                to_signed_int64(
                    centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
                )
            )
    df = spark.createDataFrame(pa.table({"fingerprint": list(hashes)}))
    blocks = anchors.split_into_blocks(distance, n_blocks)
    edges = materialize(
        anchors.find_spanning_edges(df, distance, blocks, materialize, tile_rows)
    )
    expected = reference_components(hashes, reference_near_pairs(hashes, distance))
    assert reference_components(hashes, edges.collect()) == expected
    assert (
        reference_components(
            hashes, anchors.contract_edges(edges.repartition(9), 100).collect()
        )
        == expected
    )


def test_chain_split_across_tasks_forms_one_component(spark):
    chain = (
        spark.range(1, 41)
        .select("id", F.col("id") - 1)
        .toDF("node", "root")
        .repartition(8)
    )
    roots = connected_components(anchors.contract_edges(chain, edges_per_task=10))
    assert row_multiset(roots) == Counter((node, 0) for node in range(1, 41))


def test_anchors_cover_every_value_and_all_nearby_anchors_are_enumerated(spark):
    block = anchors.BitBlock(range(9), threshold=1)
    id_col = F.col("id")
    masks_by_value = dict(
        spark.range(2**9).select(id_col, block.ways_to_anchors(id_col)).collect()
    )
    codewords = {value ^ masks[0] for value, masks in masks_by_value.items()}
    assert len(codewords) == 2**9 // block.n_syndromes
    for value, masks in masks_by_value.items():
        assert masks[0].bit_count() <= anchors.COVERING_RADIUS
        assert {value ^ m for m in masks} == {
            a for a in codewords if (a ^ value).bit_count() <= 2
        }


def test_dense_cluster_avoids_skew_and_emits_far_fewer_edges_than_pairs(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    cluster = spark.range(2048).toDF("fingerprint")
    blocks = anchors.split_into_blocks(4, 3)
    edges = anchors.find_spanning_edges(cluster, 4, blocks, materialize, tile_rows=256)
    per_task = row_multiset(edges, F.spark_partition_id())
    n_pairs = 2048 * (11 + 55 + 165 + 330) // 2
    assert (
        per_task.total() < n_pairs / 10
        and max(per_task.values()) < per_task.total() / 4
    )


def test_chooses_wider_blocks_for_large_corpus():
    assert [len(anchors.choose_cheapest_blocks(4, n)) for n in (10**6, 10**10)] == [
        3,
        2,
    ]


@pytest.fixture(scope="module")
def expected():
    """Return each row's doc_id, fingerprint and connected component of fingerprints."""
    hashes = [reference_fingerprint(text) for _, text in ROWS]
    components = reference_components(hashes, reference_near_pairs(hashes, 4))
    return [(doc_id, fp, components[fp]) for (doc_id, _), fp in zip(ROWS, hashes)]


def min_doc_id(expected, group):
    return min(
        (n for n, fp, _ in expected if fp in group and n is not None), default=None
    )


def test_assigns_fingerprint_and_min_doc_id_to_edge_case_rows(spark, expected):
    actual = row_multiset(find_near_duplicate_groups(documents(spark, ROWS)))
    assert actual == Counter(
        (n, fp, min_doc_id(expected, group)) for n, fp, group in expected
    )
    assert {component for doc_id, _, component in actual if doc_id in (20, 21)} == {19}


def test_deduplication_keeps_one_unchanged_row_per_group(
    spark, expected, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(spark, ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert "Exchange" not in plan_of(deduplicated).partition("LeftSemi")[0]
    actual = row_multiset(deduplicated)
    assert actual <= row_multiset(docs)
    groups = {group for *_, group in expected}
    assert Counter(row[0] for row in actual.elements()) == Counter(
        min_doc_id(expected, group) for group in groups
    )


def test_duplicate_rows_are_dropped_before_text_is_shuffled(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(1, prose(1)), (2, prose(2)), (None, prose(3))]
    deduplicated = drop_near_duplicates(documents(spark, rows + rows[-1:] * 100))
    assert row_multiset(deduplicated, "doc_id", "text") == dict.fromkeys(rows, 1)
    plan = plan_of(deduplicated).splitlines()
    [agg_index] = [i for i, line in enumerate(plan) if "partial_first" in line]
    assert "Exchange" in plan[agg_index - 1] and "LeftSemi" not in "".join(
        plan[agg_index:]
    )
