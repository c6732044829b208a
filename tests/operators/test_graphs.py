import random
from collections import Counter, defaultdict

import pytest

from opsflow.operators import graphs
from tests.support import collect_sorted_rows, table


def distances(start: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distance_by_node, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distance_by_node:
                distance_by_node[target] = distance_by_node[node] + 1
                queue.append(target)
    return distance_by_node


def test_hierarchy_traversal_handles_long_chains_hubs_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 34)}
    hub = dict.fromkeys(range(100, 200), 16)
    cycles = {300: 301, 301: 302, 302: 300, 303: 302, 304: 304}
    parents = {0: None, **chain, **hub, **cycles, 400: 999}
    root_paths = {
        node: distances(node, list(parents.items())) for node in parents.keys() - cycles
    }
    root_paths = {
        node: [ancestor for ancestor in path if ancestor in parents]
        for node, path in root_paths.items()
    }
    subtree_sizes = Counter(
        ancestor for path in root_paths.values() for ancestor in path
    )
    expected = [
        (node, path[-1], len(path) - 1, subtree_sizes[node])
        for node, path in root_paths.items()
    ]
    expected += [(node, None, None, None) for node in cycles]

    nodes_df = table(
        spark,
        "node int, parent int, size bigint",
        [(*edge, 1) for edge in parents.items()],
    )
    assert collect_sorted_rows(graphs.climb(nodes_df, ["size"])) == sorted(expected)


def test_connected_components_of_path_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(40)] + [
        (100, node) for node in range(101, 300)
    ]
    edges += [tuple(rng.sample(range(400, 600), 2)) for _ in range(90)]
    undirected_edges = edges + [edge[::-1] for edge in edges]

    nodes_by_component = defaultdict(set)
    components_df = graphs.connected_components(
        table(spark, "source int, target int", edges)
    )
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component[component].add(node)
    expected = {frozenset(distances(node, undirected_edges)) for node, _ in edges}
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_large_graph_labels_are_not_broadcast(spark, written_plans):
    pairs_df = spark.range(60_000).selectExpr(
        "2 * id AS source", "2 * id + 1 AS target"
    )
    path_df = spark.range(-9, -1).selectExpr("id AS source", "id + 1 AS target")
    components_df = graphs.connected_components(pairs_df.union(path_df))
    sizes_df = (
        components_df.groupBy("component")
        .count()
        .toDF("component", "size")
        .groupBy("size")
        .count()
    )
    assert collect_sorted_rows(sizes_df) == [(2, 60_000), (9, 1)]
    first_join_plan = next(plan for plan in written_plans if "Join" in plan)
    assert "BroadcastExchange" not in first_join_plan


def test_empty_graph_has_no_components(spark):
    assert (
        collect_sorted_rows(
            graphs.connected_components(table(spark, "source int, target int", []))
        )
        == []
    )


@pytest.mark.parametrize(("ring", "max_shortcuts"), [(300, None), (19, 0)])
def test_find_reachable_nodes_returns_shortest_distances(spark, ring, max_shortcuts):
    edges = [(node, (node + 1) % ring) for node in range(ring)] + [
        (2, 9),
        (2, 9),
        (5, 5),
        (-1, -2),
    ]
    origins = [0, 3, -2]
    reachable_df = graphs.find_reachable_nodes(
        table(spark, "origin int", [(origin,) for origin in origins]),
        table(spark, "source int, target int", edges),
        max_shortcuts,
    )
    expected = [
        (start, *node_distance)
        for start in origins
        for node_distance in distances(start, edges).items()
    ]
    assert collect_sorted_rows(reachable_df) == sorted(expected)
