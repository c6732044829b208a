"""Transitive queries over the issue graph: parent hierarchies and blocker chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit, struct, when

from opsflow.functions.times import parse_date
from opsflow.operators.graphs import climb, longest_paths, find_reachable_nodes
from opsflow.operators.keyed import with_key_exists
from opsflow.plans.projects.timeline import (
    DONE,
    START_FIELD,
    custom_field,
    filter_open_epics,
)
from opsflow.storage import materialize

BLOCKS_LINK_TYPE = "Blocks"


def roll_up_hierarchy(issues: DataFrame) -> DataFrame:
    """Return each issue's root, depth, descendant count and mean leaf completion.

    All four are null if the issue's ancestor chain contains a cycle.
    """
    nodes = issues.selectExpr(
        "issue_key AS node", "parent_key AS parent", "percent_done"
    )
    flagged_nodes = with_key_exists(
        nodes, issues.selectExpr("parent_key AS node"), "node", "is_parent"
    )
    leaf_percent = when(~col("is_parent"), col("percent_done"))
    measures = {
        "issues": lit(1).cast("long"),
        "rated_leaves": leaf_percent.isNotNull().cast("long"),
        "percent_sum": coalesce(leaf_percent, lit(0)).cast("long"),
    }
    return climb(flagged_nodes.withColumns(measures), list(measures)).selectExpr(
        "node AS issue_key",
        "root AS root_key",
        "int(depth) AS depth",
        "issues - 1 AS descendants",
        "try_divide(percent_sum, rated_leaves) AS leaf_percent",
    )


def find_epic_blockers(issues: DataFrame) -> DataFrame:
    """Find each open epic's transitive blockers, excluding itself, with shortest path lengths."""
    epics = filter_open_epics(issues).selectExpr("issue_key AS origin")
    reachable = find_reachable_nodes(epics, _get_blocker_edges(issues)).filter(
        "steps > 0"
    )
    # Deleted issues have no outgoing edges, so they can only end a path. The inner join drops them.
    existing_issues = issues.select(
        col("issue_key").alias("node"),
        (col("status_name") != DONE).alias("blocker_open"),
    )
    return reachable.join(existing_issues, "node").selectExpr(
        "origin AS epic_key", "node AS blocker_key", "steps", "blocker_open"
    )


def compute_schedule_slippage(issues: DataFrame) -> DataFrame:
    """Compute how many days each open, scheduled issue must slip to start after its blockers end.

    Delays propagate transitively. `driver_key` is the blocker that finishes last, with ties broken
    by the smallest key. An issue in or downstream of a blocker cycle is `unschedulable`.
    """
    date_columns = {
        "planned_start": parse_date(custom_field(START_FIELD)),
        "planned_finish": parse_date(col("due_date")),
    }
    open_issues = issues.filter(col("status_name") != DONE).withColumns(date_columns)
    planned = open_issues.filter("planned_start <= planned_finish")
    planned = materialize(
        planned.select("issue_key", *date_columns, "issue_links"), "planned"
    )
    planned_finishes = planned.selectExpr(
        "issue_key AS node", "unix_date(planned_finish) AS value"
    )
    duration_days = expr("datediff(planned_finish, planned_start) + 1 AS weight")
    edges = _get_blocker_edges(planned, duration_days).join(
        planned_finishes.selectExpr("node AS target"), "target"
    )
    adjusted_finishes = longest_paths(planned_finishes, edges)

    latest_blocker = F.min(struct(-col("value"), "target"))["target"].alias(
        "latest_blocker"
    )
    blockers = _get_blocker_edges(planned).join(
        adjusted_finishes.dropna().toDF("target", "value"), "target"
    )
    driving_blockers = blockers.groupBy(col("source").alias("issue_key")).agg(
        latest_blocker
    )
    slippage = planned.join(adjusted_finishes.toDF("issue_key", "value"), "issue_key")
    slippage = slippage.withColumn(
        "slip_days", expr("value - unix_date(planned_finish)")
    )
    return slippage.join(driving_blockers, "issue_key", "left").selectExpr(
        "issue_key",
        *date_columns,
        "slip_days",
        "if(slip_days > 0, latest_blocker, NULL) AS driver_key",
        "slip_days IS NULL AS unschedulable",
    )


def _get_blocker_edges(issues: DataFrame, *extra_columns: Column) -> DataFrame:
    links = issues.select("*", inline("issue_links")).filter(
        col("link_type") == BLOCKS_LINK_TYPE
    )
    endpoints = col("issue_key").alias("source"), col("inward_key").alias("target")
    return links.select(*endpoints, *extra_columns).dropna()
