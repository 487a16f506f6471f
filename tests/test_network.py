import random
from collections import Counter

import numpy as np
import pytest

from farelake.network import queries
from farelake.network.catchments import find_catchments
from farelake.network.paths import find_fastest_paths
from farelake.network.rank import compute_pagerank
from farelake.schemas import INT, LONG, schema
from farelake.sources.frames import create_local_df
from tests.support import collect_sorted_rows

FLOWS_SCHEMA = schema(pulocationid=INT, dolocationid=INT, trips=LONG)
ROUTE_COUNTS_SQL = """
    SELECT pulocationid, dolocationid, count(*) FROM valid_trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


def reference_pagerank(flows: list[tuple]) -> list[tuple]:
    nodes = sorted({node for flow in flows for node in flow[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for origin, destination, trip_count in flows:
        adjacency[nodes.index(origin), nodes.index(destination)] = trip_count
    out_weights = adjacency.sum(axis=1)
    adjacency[out_weights == 0] = 1
    transition_matrix = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return [
        (node, out_weight, pytest.approx(score, rel=1e-4))
        for node, out_weight, score in zip(nodes, out_weights, scores)
    ]


def modularity(flows: list[tuple], community_by_node: dict) -> float:
    edges = [flow for flow in flows if flow[0] != flow[1]]
    total_weight = sum(weight for _, _, weight in edges)
    community_volumes = Counter()
    for origin, destination, weight in edges:
        community_volumes[community_by_node[origin]] += weight
        community_volumes[community_by_node[destination]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in community_volumes.values()
    )


def test_pagerank_converges_with_dangling_nodes_self_loops_and_cycles(spark):
    flows = [
        (1, 2, 5),
        (2, 1, 1),
        (3, 1, 1),
        (3, 4, 9),
        (5, 5, 2),
        (6, 5, 1),
        (6, 3, 1),
    ]
    assert collect_sorted_rows(
        compute_pagerank(create_local_df(spark, flows, FLOWS_SCHEMA))
    ) == reference_pagerank(flows)


def test_fastest_paths_span_long_chains_and_break_ties_by_fewest_hops(spark):
    edges = [(node, node + 1, 10) for node in range(40)] + [(0, 3, 30), (3, 5, 21)]
    edges_df = create_local_df(
        spark, edges, schema(origin_id=INT, destination_id=INT, seconds=LONG)
    )
    assert collect_sorted_rows(find_fastest_paths(edges_df)) == [
        (start, end, 10 * (end - start), end - start - 2 * (start == 0 and end >= 3))
        for start in range(41)
        for end in range(start + 1, 41)
    ]


def test_catchments_span_long_chains_and_cycles(spark):
    chain_edges = [(node, node + 1, 2) for node in range(40)]
    cycle_edges = [(100 + node, 100 + (node + 1) % 24, 2) for node in range(24)]
    tie_edges = [(50, 110, 3), (50, 200, 3), (300, 300, 9)]
    catchments_df = find_catchments(
        create_local_df(spark, chain_edges + cycle_edges + tie_edges, FLOWS_SCHEMA)
    )
    assert Counter(
        collect_sorted_rows(catchments_df, "catchment_id", "catchment_size")
    ) == {
        (0, 41): 41,
        (50, 25): 25,
        (200, 1): 1,
    }
