"""Tests for connected components and closeness centrality, checked against reference algorithms."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pytest

from homeworth.operators import closeness
from homeworth.operators.closeness import local_closeness
from homeworth.operators.components import connected_components
from homeworth.operators.pivot_closeness import global_closeness
from homeworth.operators.streets import (
    parse_street_lines,
    build_street_edges,
    build_street_nodes,
)
from homeworth.plans import street_network
from homeworth.plans.definitions import load_sql_definition
from homeworth.session import TASK_ROWS
from homeworth.sources.tables import create_small_table
from homeworth.sources.versioned import read_published
from tests.support import force_large_table_mode, settings, run_sql_to_pandas

EDGE_SCHEMA = "node_a long, node_b long, length_m double"


def all_shortest_paths(edges, radius=math.inf) -> dict[int, dict[int, float]]:
    adjacency = defaultdict(list)
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    paths = {}
    for source in adjacency:
        distances = paths.setdefault(source, {})
        queue = [(0.0, source)]
        while queue:
            distance, node = heapq.heappop(queue)
            if node not in distances and distance <= radius:
                distances[node] = distance
                for neighbour, length in adjacency[node]:
                    heapq.heappush(queue, (distance + length, neighbour))
    return paths


def reference_closeness(paths) -> dict[int, float]:
    return {
        node: (
            (len(distances) - 1) ** 2 / sum(distances.values()) / (len(paths) - 1)
            if sum(distances.values())
            else 0.0
        )
        for node, distances in paths.items()
    }


def make_edge_case_network() -> list[tuple[int, int, float]]:
    """Build a long chain with shortcuts, a parallel edge, a zero-length component and an isolated self-loop."""
    rng = np.random.default_rng(5)
    chain = [(i, i + 1, float(rng.integers(5, 60))) for i in range(100)]
    shortcuts = [
        (int(a), int(b), float(rng.integers(50, 400)))
        for a, b in rng.integers(0, 100, (15, 2))
    ]
    return [
        *chain,
        *shortcuts,
        (1, 0, 999.0),
        (200, 201, 0.0),
        (300, 300, 10.0),
        (400, 401, 400.0),
        (401, 402, 300.0),
    ]


def test_connected_components_of_long_paths_stars_and_self_loops(spark, either_route):
    edges = (
        [(i, i + 1, 1) for i in range(300)]
        + [(1000, i, 1) for i in range(700, 900)]
        + [
            (5000, 5000, 1),
            (-7, 6000, 1),
        ]
    )
    actual = connected_components(
        create_small_table(spark, edges, "a long, b long, length int")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(reachable)) for node, reachable in all_shortest_paths(edges).items()
    )


def test_local_closeness_matches_dijkstra(spark, either_route):
    edges = make_edge_case_network()
    paths = all_shortest_paths(edges, radius=400)
    actual = local_closeness(
        create_small_table(spark, edges, EDGE_SCHEMA), 400, "length_m"
    ).collect()
    assert {r.node_id: (r.n_reached, r.sum_distance) for r in actual} == {
        n: (len(p), sum(p.values())) for n, p in paths.items()
    }
    assert {r.node_id: r.closeness for r in actual} == pytest.approx(
        reference_closeness(paths)
    )


def test_splitting_high_degree_nodes_preserves_all_paths(spark):
    edges = [(0, leaf, float(leaf)) for leaf in range(1, 200)] + [
        (-1, leaf, 30.0) for leaf in range(150, 200)
    ]
    with force_large_table_mode(spark, task_rows=500):
        actual = local_closeness(
            create_small_table(spark, edges, EDGE_SCHEMA), 190, "length_m"
        ).collect()
    assert {r.node_id: (r.n_reached, r.sum_distance) for r in actual} == {
        n: (len(p), sum(p.values()))
        for n, p in all_shortest_paths(edges, radius=190).items()
    }


def test_global_closeness_is_exact_with_a_pivot_per_node(spark):
    edges = make_edge_case_network()
    paths = all_shortest_paths(edges)
    nodes = create_small_table(
        spark,
        [(node, node / 1000, 40.0) for node in paths],
        "node_id long, longitude double, latitude double",
    )
    actual = global_closeness(
        create_small_table(spark, edges, EDGE_SCHEMA), nodes
    ).collect()
    assert {r.node_id: (r.component_id, r.n_reached) for r in actual} == {
        n: (min(p), len(p)) for n, p in paths.items()
    }
    assert {r.node_id: r.closeness for r in actual} == pytest.approx(
        reference_closeness(paths)
    )


def test_estimated_closeness_is_within_tolerance(spark, either_route, medium_data):
    edges = run_sql_to_pandas(load_sql_definition("street_graph"), medium_data)
    expected = reference_closeness(
        all_shortest_paths(zip(edges.node_a, edges.node_b, edges.length_m))
    )
    actual = street_network.street_global_closeness(spark, medium_data).collect()
    assert {row.node_id: row.closeness for row in actual} == pytest.approx(
        expected, rel=0.03
    )


def test_reversed_and_repeated_segments_are_deduplicated(spark):
    segments = [
        (1, 2, "LINESTRING (-3 40, -3 40.001)"),
        (2, 1, "LINESTRING(-3.0 40.0010,-3 40)"),
        (1, 2, "LINESTRING (-3.001 40, -3.001 40.001, -3 40.001)"),
        (2, 9, "LINESTRING (-3 40.001"),
    ]
    lines = parse_street_lines(
        create_small_table(spark, segments, "from_node long, to_node long, wkt string")
    )
    [edge] = build_street_edges(lines).collect()
    assert edge[:4] == (1, 2, 3, 2) and edge.length_m == pytest.approx(110.99, abs=0.01)
    assert sorted(row[:3] for row in build_street_nodes(lines).collect()) == [
        (1, -3.001, 40.0),
        (2, -3.0, 40.001),
    ]


def test_street_graph_publishes_node_coordinates_in_metres(spark, small_data, tmp_path):
    edges = street_network.street_graph(spark, small_data, str(tmp_path)).toPandas()
    nodes = read_published(spark, f"{tmp_path}/nodes").toPandas()
    assert set(nodes.node_id) == {*edges.node_a, *edges.node_b}
    assert (
        nodes.easting.between(4e5, 5e5).all()
        and nodes.northing.between(4.4e6, 4.5e6).all()
    )


def test_partition_count_scales_with_path_count(spark, monkeypatch):
    original_fn = closeness._sum_up_finished
    partition_counts = []

    def record_partition_count(paths):
        partition_counts.append(paths.rdd.getNumPartitions())
        return original_fn(paths)

    monkeypatch.setattr(closeness, "_sum_up_finished", record_partition_count)
    ring = spark.range(30_000).selectExpr("id AS node_a", "(id + 1) % 30000 AS node_b")
    with settings(spark, {TASK_ROWS: 50_000}):
        scores = local_closeness(ring, 1)
    assert (
        partition_counts == [11]
        and scores.where("n_reached = 3 AND sum_distance = 2").count() == 30_000
    )
