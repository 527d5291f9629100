"""Connected components and shortest paths, with iteration counts logarithmic in path length.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.operators.frames import union_all
from scanroom.operators.skew import salted_join, enable_skew_join
from scanroom.sinks.scratch import materialize, scratch_tables

# The maximum in-degree at which a node is cheap to contract.
_MAX_CONTRACTION_DEGREE = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node, `root`. Roots have no row of their own.

    `edges_df` is a two-column undirected edge list. The algorithm alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until
    every component is a star. Neither step increases the edge count.
    """
    src_col, dst_col = edges_df.columns
    oriented_df = edges_df.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        links = checkpoint(oriented_df.distinct())
        while not _is_star_forest(links):
            links = checkpoint(_small_star(_large_star(links)))
        return materialize(links)


def _min_neighbours(links: DataFrame, key: str) -> DataFrame:
    return enable_skew_join(
        links.groupBy(F.col("node").alias(key)).agg(F.min("root").alias("lowest"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = links.join(_min_neighbours(links, "root"), "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = links.join(_min_neighbours(links, "node"), "node")
    return joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    return (
        links.select(F.posexplode(F.array("root", "node")).alias("is_upper", "end"))
        .groupBy("end")
        .agg(((F.max("is_upper") == 1) & (F.count("*") > 1)).alias("is_inner"))
        .where(F.col("is_inner"))
        .isEmpty()
    )


def shortest_distances(edges_df: DataFrame) -> DataFrame:
    """Return the shortest `distance` to each reachable `node`.

    `edges_df` has `source`, `target` and a non-negative integer `length`. Paths start at the edges
    whose source is null.

    Each iteration relaxes the edges to update the known distances. It also contracts nodes with a
    low in-degree, replacing their outgoing edges with shortcuts from their predecessors, which
    halves every chain. If the graph exceeds its edge budget, only nodes with a single predecessor
    are contracted, since those never add an edge.
    """
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        graph_df = checkpoint(_deduplicate_edges(edges_df))
        num_edges, distance_state = _get_convergence_state(graph_df)
        edge_budget, previous_state = num_edges * _MAX_CONTRACTION_DEGREE, None
        while num_edges and distance_state != previous_state:
            graph_df = checkpoint(
                _advance(
                    graph_df, _MAX_CONTRACTION_DEGREE if num_edges <= edge_budget else 1
                )
            )
            previous_state = distance_state
            num_edges, distance_state = _get_convergence_state(graph_df)
        distances_df = graph_df.where(F.col("source").isNull())
        return materialize(
            distances_df.select("target", "length").toDF("node", "distance")
        )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where(~F.col("source").eqNullSafe(F.col("target")))
        .groupBy("source", "target")
        .agg(F.min("length").cast("long").alias("length"))
    )


def _get_convergence_state(graph_df: DataFrame) -> tuple[int, tuple]:
    """Return the node-to-node edge count and a fingerprint that changes when any distance does."""
    distance = F.when(F.col("source").isNull(), F.col("length"))
    num_edges, *distance_state = graph_df.agg(
        F.count("source"), F.count(distance), F.sum(distance)
    ).first()
    return num_edges, tuple(distance_state)


def _advance(graph_df: DataFrame, max_in_degree: int) -> DataFrame:
    distances_df = graph_df.where(F.col("source").isNull())
    edges_df = graph_df.where(F.col("source").isNotNull())
    hubs_df = (
        edges_df.groupBy("target")
        .count()
        .where(F.col("count") > max_in_degree)
        .select("target")
    )
    incoming_edges_df = union_all(
        [
            distances_df,
            edges_df.join(enable_skew_join(hubs_df), "target", "left_anti"),
            hubs_df.withColumns({"source": F.col("target"), "length": F.lit(0)}),
        ]
    ).select("source", F.col("target").alias("via"), F.col("length").alias("lead"))
    extended_edges_df = salted_join(
        edges_df.withColumnRenamed("source", "via"), incoming_edges_df, ["via"]
    ).select("source", "target", (F.col("lead") + F.col("length")).alias("length"))
    return _deduplicate_edges(distances_df.unionByName(extended_edges_df))
