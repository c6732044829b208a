"""Hierarchy traversal, connected components, reachability and longest paths using iterative joins.

Each algorithm runs to convergence and materializes every iteration to shared scratch storage, so
query plans stay small and a lost executor recomputes at most one iteration. Neighbours are never
collected into one row: high-degree nodes are pre-aggregated, or split by AQE skew join handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from opsflow.operators.columns import union_by_name
from opsflow.storage import materialize, materialize_with_count

_PATH_KEY = ["origin", "node"]
_SHORTCUTS_PER_EDGE = 4
_MIN_SHORTCUT_BUDGET = 1_000_000
_PASSES_PER_TABLE = 16
_MAX_BROADCAST_EDGES = 50_000


def climb(nodes_df: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Follow `parent` from every `node` to its root, in about log2(depth) iterations.

    A node whose parent is null or unknown is a root. Returns `node`, its `root`, its `depth`,
    and each of `sum_cols` summed over the node and its descendants. All columns except `node`
    are null for a node whose ancestor chain contains a cycle.

    Uses pointer jumping, doubling the stride each iteration: a node points to the ancestor one
    stride up, or to its root if closer, and its sums cover nodes less than one stride below it.
    """
    parents_df = nodes_df.select(col("node").alias("parent"), col("node").alias("root"))
    state_df = nodes_df.join(parents_df, "parent", "left").select(
        "node",
        coalesce("root", "node").alias("root"),
        col("root").isNotNull().cast("long").alias("depth"),
        *sum_cols,
    )
    stride, prev_active_count = 1, None
    while True:
        state_df, active_count = materialize_with_count(
            state_df, "climb", col("depth") == stride
        )
        # Depths are contiguous, so if no new node reaches a root, only cycles remain.
        if active_count in (0, prev_active_count):
            break
        state_df = _double_stride(state_df, stride, sum_cols)
        stride = 2 * stride
        prev_active_count = active_count
    reached_root = col("depth") < stride
    result_cols = ("root", "depth", *sum_cols)
    return state_df.select(
        "node", *(when(reached_root, col(name)).alias(name) for name in result_cols)
    )


def _double_stride(
    state_df: DataFrame, stride: int, sum_cols: Sequence[str]
) -> DataFrame:
    active_df = state_df.filter(col("depth") == stride)
    ancestors_df = state_df.selectExpr(
        "node AS root", "root AS next_root", "depth AS next_depth"
    )
    advanced_df = active_df.join(ancestors_df, "root").selectExpr(
        "node", "next_root AS root", "depth + next_depth AS depth", *sum_cols
    )
    next_state_df = state_df.filter(col("depth") < stride).unionByName(advanced_df)
    if not sum_cols:
        return next_state_df
    descendant_sums_df = active_df.groupBy(col("root").alias("node")).agg(
        *(F.sum(name).alias(f"{name}_below") for name in sum_cols)
    )
    sum_exprs = (f"{name} + coalesce({name}_below, 0) AS {name}" for name in sum_cols)
    return next_state_df.join(descendant_sums_df, "node", "left").selectExpr(
        "node", "root", "depth", *sum_exprs
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every `node` of the undirected `source`-`target` edges with its `component`.

    The label is one of the component's nodes. Each iteration merges every node into the lowest-hash
    node among itself and its neighbours, which shrinks the graph by a constant factor regardless
    of topology (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    edges_df, edge_count = materialize_with_count(_normalize_edges(edges_df), "edges")
    mapping_dfs = []
    while True:
        mapping_df = materialize(
            _min_rank_neighbours(edges_df, pass_no=len(mapping_dfs)), "merges"
        )
        # Labels compress so well that Spark's file size estimate would broadcast millions of them.
        mapping_dfs.append(
            mapping_df.hint("merge")
            if edge_count > _MAX_BROADCAST_EDGES
            else mapping_df
        )
        edges_df, edge_count = materialize_with_count(
            _contract_edges(edges_df, mapping_dfs[-1]), "edges"
        )
        if not edge_count:
            break
    labels_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        final_labels_df = labels_df.toDF("component", "final")
        labels_df = mapping_df.join(final_labels_df, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("source <> target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return canonical_df.distinct()


def _min_rank_neighbours(edges_df: DataFrame, pass_no: int) -> DataFrame:
    source_rank, target_rank = (
        xxhash64(endpoint, lit(pass_no)) for endpoint in ("source", "target")
    )
    candidates_df = edges_df.select(
        explode(array("source", "target")).alias("node"),
        when(source_rank < target_rank, col("source"))
        .otherwise(col("target"))
        .alias("end"),
        least(source_rank, target_rank).alias("rank"),
    )
    return candidates_df.groupBy("node").agg(min_by("end", "rank").alias("component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        relabelled_df = edges_df.join(
            mapping_df.withColumnRenamed("node", endpoint), endpoint
        )
        edges_df = relabelled_df.drop(endpoint).withColumnRenamed("component", endpoint)
    return _normalize_edges(edges_df)


def find_reachable_nodes(
    origins_df: DataFrame, edges_df: DataFrame, max_shortcuts: int | None = None
) -> DataFrame:
    """Return every `node` reachable from each `origin` via `source`-`target` edges, including itself.

    `steps` is the shortest path length. Runs a multi-source breadth-first search over shortcut
    edges that cover all paths up to the current stride. The stride doubles each iteration as long
    as that adds at most `max_shortcuts` (by default a few per edge). Long chains therefore need
    few iterations, while dense graphs, which are shallow anyway, are searched one hop at a time.
    """
    direct_edges_df = edges_df.selectExpr(
        "source AS node", "target AS next", "1 AS length"
    ).distinct()
    shortcuts_df, edge_count = materialize_with_count(direct_edges_df, "shortcuts")
    if max_shortcuts is None:
        max_shortcuts = max(_SHORTCUTS_PER_EDGE * edge_count, _MIN_SHORTCUT_BUDGET)
    initial_paths_df = origins_df.selectExpr("origin", "origin AS node", "0 AS steps")
    frontier_df, frontier_count = materialize_with_count(initial_paths_df, "reached")
    visited_dfs = [frontier_df]
    depth = 0
    stride = 1
    can_double = True
    while frontier_count:
        if depth and can_double:
            can_double = _estimate_doubling_rows(shortcuts_df, stride) <= max_shortcuts
            if can_double:
                shortcuts_df = materialize(
                    _double_shortcuts(shortcuts_df, stride), "shortcuts"
                )
                stride *= 2
        depth += stride
        on_frontier = col("steps") == depth
        new_paths_df = _extend_paths(frontier_df, shortcuts_df).join(
            union_by_name(visited_dfs), _PATH_KEY, "left_anti"
        )
        new_paths_df, frontier_count = materialize_with_count(
            new_paths_df, "reached", on_frontier
        )
        frontier_df = new_paths_df.filter(on_frontier)
        visited_dfs = [*visited_dfs, new_paths_df]
        if len(visited_dfs) == _PASSES_PER_TABLE:
            visited_dfs = [materialize(union_by_name(visited_dfs), "reached")]
    return union_by_name(visited_dfs)


def longest_paths(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Increase each `node`'s `value` to at least each outgoing edge's `weight` plus its target's value.

    Edges are directed from `source` to `target`, and both endpoints must be in `nodes_df`. A node
    that is on a cycle, or can reach one, gets null. Weights must be non-negative.

    Each node is represented by its *terms*: its own value and its outgoing edges. Each iteration
    replaces an edge with its target's terms, halving chain lengths. High-degree targets are expanded
    only once their terms are resolved, so the table stays within a few times its initial size.
    """
    values_df = nodes_df.selectExpr(
        "node", "if(false, node, NULL) AS target", "bigint(value) AS weight"
    )
    terms_df = values_df.union(edges_df.select("source", "target", "weight"))
    row_budget = prev_unresolved_count = None
    while True:
        max_weights_df = terms_df.groupBy("node", "target").agg(
            F.max("weight").alias("weight")
        )
        terms_df, term_count = materialize_with_count(max_weights_df, "terms")
        degrees_df = terms_df.groupBy("node").agg(
            count("target").alias("degree"), F.max("weight").alias("value")
        )
        degrees_df, unresolved_count = materialize_with_count(
            degrees_df, "degrees", col("degree") > 0
        )
        # Each iteration resolves at least one node unless all unresolved nodes depend on a cycle.
        if unresolved_count in (0, prev_unresolved_count):
            return degrees_df.selectExpr("node", "if(degree = 0, value, NULL) AS value")
        row_budget = row_budget or max(
            _SHORTCUTS_PER_EDGE * term_count, _MIN_SHORTCUT_BUDGET
        )
        expandable_df = degrees_df.filter(
            col("degree") <= max(1, row_budget // term_count)
        ).select("node")
        target_terms_df = terms_df.join(expandable_df, "node").toDF(
            "target", "next", "further"
        )
        # Cap weights to avoid overflow: they keep doubling on cycles, where they are discarded anyway.
        path_weight = least(col("weight") + col("further"), lit(1 << 61))
        expanded_df = terms_df.join(target_terms_df, "target").select(
            "node", "next", path_weight
        )
        unchanged_df = terms_df.join(
            expandable_df.toDF("target"), "target", "left_anti"
        ).select(terms_df.columns)
        terms_df = unchanged_df.union(expanded_df)
        prev_unresolved_count = unresolved_count


def _extend_paths(paths_df: DataFrame, shortcuts_df: DataFrame) -> DataFrame:
    extended_df = paths_df.join(shortcuts_df, "node")
    return _keep_shortest_paths(
        extended_df.selectExpr("origin", "next AS node", "steps + length AS steps")
    )


def _keep_shortest_paths(paths_df: DataFrame) -> DataFrame:
    return paths_df.groupBy(*_PATH_KEY).agg(F.min("steps").alias("steps"))


def _double_shortcuts(shortcuts_df: DataFrame, stride: int) -> DataFrame:
    paths_df = shortcuts_df.toDF("origin", "node", "steps")
    extended_df = _extend_paths(paths_df.filter(col("steps") == stride), shortcuts_df)
    return (
        _keep_shortest_paths(paths_df.union(extended_df))
        .filter("origin <> node")
        .toDF(*shortcuts_df.columns)
    )


def _estimate_doubling_rows(shortcuts_df: DataFrame, stride: int) -> float:
    """Estimate the row count of the join in `_double_shortcuts` from node degrees alone."""
    endpoints_df = shortcuts_df.selectExpr(
        f"stack(2, next, double(length = {stride}), 0d, node, 0d, 1d) AS (node, arrives, leaves)"
    )
    path_counts_df = endpoints_df.groupBy("node").agg(
        (F.sum("arrives") * F.sum("leaves")).alias("paths")
    )
    return path_counts_df.agg(F.sum("paths")).first()[0] or 0.0
