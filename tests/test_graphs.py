"""Tests for the graph algorithms: agreement with reference implementations and iteration counts."""

import math
from random import Random

import pyarrow as pa
from hypothesis import given

from scanroom.operators import graphs
from tests.support.rows import collect_sorted


def make_edges_df(spark, edges, *columns):
    schema = pa.schema([(name, pa.int64()) for name in columns])
    rows = [dict(zip(columns, edge)) for edge in edges]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def random_graphs(most_edges):
    """Yield edge lists for 200 disjoint graphs of 20 nodes each, ranging from sparse to dense."""
    rng = Random(0)
    for first_node in range(-2000, 2000, 20):
        nodes = range(first_node, first_node + 20)
        yield [
            tuple(rng.choices(nodes, k=2)) for _ in range(rng.randint(1, most_edges))
        ]


def relax_edges(values, edges):
    """Run Bellman-Ford edge relaxation to convergence, updating `values` in place and returning it."""
    for _ in edges:
        for source, target, length in edges:
            if values.get(source, math.inf) + length < values.get(target, math.inf):
                values[target] = values[source] + length
    return values


def count_calls(monkeypatch, name):
    calls, original = [], getattr(graphs, name)
    monkeypatch.setattr(graphs, name, lambda *args: calls.append(1) or original(*args))
    return calls


def test_connected_components_match_min_label_propagation(spark):
    edges, labels = [], {}
    for graph in random_graphs(most_edges=30):
        symmetric_edges = [(*pair, 0) for edge in graph for pair in (edge, edge[::-1])]
        labels |= relax_edges(
            {node: node for edge in graph for node in edge}, symmetric_edges
        )
        edges += graph
    result = graphs.connected_components(make_edges_df(spark, edges, "a", "b"))
    assert collect_sorted(result) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_shortest_distances_match_bellman_ford(spark):
    edges, distances = [], {}
    for graph in random_graphs(most_edges=120):
        weighted_edges = [
            (None, graph[0][0], 1),
            *((*edge, n % 4) for n, edge in enumerate(graph)),
        ]
        distances |= relax_edges({None: 0}, weighted_edges)
        edges += weighted_edges
    del distances[None]
    result = graphs.shortest_distances(
        make_edges_df(spark, edges, "source", "target", "length")
    )
    assert dict(collect_sorted(result)) == distances


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    chain = Random(0).sample(range(1000), 1000)
    chain_edges = list(zip(chain, chain[1:]))
    large_star_calls = count_calls(monkeypatch, "_large_star")
    advance_calls = count_calls(monkeypatch, "_advance")

    components = graphs.connected_components(
        make_edges_df(spark, chain_edges, "a", "b")
    )
    assert collect_sorted(components) == [(node, 0) for node in range(1, 1000)]
    edges = [
        (None, chain[0], 0),
        *((*pair, 1) for edge in chain_edges for pair in (edge, edge[::-1])),
    ]
    distances = graphs.shortest_distances(
        make_edges_df(spark, edges, "source", "target", "length")
    )
    assert collect_sorted(distances, "distance", "node") == list(enumerate(chain))
    assert max(len(large_star_calls), len(advance_calls)) <= 12
