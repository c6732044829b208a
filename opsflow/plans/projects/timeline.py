"""From tracker issues to dated task rows. Each open epic is one *project* of the chart."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from opsflow.functions import pairs
from opsflow.functions.numbers import rounded_mean
from opsflow.functions.times import parse_date
from opsflow.operators.columns import union_by_name
from opsflow.operators.filters import first_failed_rule, keep_values
from opsflow.operators.ordering import with_group_row_number
from opsflow.sinks.database import replace_rows
from opsflow.sinks.store import Store
from opsflow.sources.database import Database
from opsflow.storage import materialize

DONE = "Done"
START_FIELD = "Start date"
BROWSE_URL = "https://tracker.example/browse/"

DATE_COLUMNS = ("project_start", "project_finish", "task_start", "task_finish")
TASKS_PER_PAGE = 500

_BAR_ORDER = ["is_member", "task"]


@dataclass(frozen=True)
class Timeline:
    """The stored task table, and the members that were left out of it for lack of dates."""

    tasks: DataFrame
    rejected: DataFrame

    def in_chart_order(self) -> DataFrame:
        """The tasks as a chart stacks its bars from the bottom, so with each epic last."""
        return self.tasks.orderBy("project", desc("row_num"))


def filter_open_epics(
    issues: DataFrame, project_keys: Sequence[str] | None = None
) -> DataFrame:
    """The epics that are not done, of the given tracker projects or of all."""
    chosen = keep_values(issues, col("project_key"), project_keys)
    return chosen.filter((col("issue_type") == "Epic") & (col("status_name") != DONE))


def custom_field(name: str) -> Column:
    """The value of an issue's first custom field of that name."""
    names = col("custom_fields.field_name")
    values = col("custom_fields.field_value")
    return pairs.first_value(names, values, name)


def get_epic_members(
    issues: DataFrame, project_keys: Sequence[str] | None
) -> DataFrame:
    """One row per open epic (`project`) and member issue.

    The `membership` is 'epic' for the epic itself, 'child', or 'link' for an inward link. An
    issue that is both a child and linked appears twice.
    """
    dated = issues.withColumns(
        {
            "start": parse_date(custom_field(START_FIELD)),
            "due": parse_date(col("due_date")),
        }
    )
    project = {
        "project": col("issue_key"),
        "project_start": coalesce("start", "due"),
        "project_finish": col("due"),
    }
    epics = filter_open_epics(dated, project_keys).withColumns(project)
    as_parents = epics.select(*project, col("project").alias("parent_key"))
    as_linkers = epics.select(
        *project, explode("issue_links.inward_key").alias("issue_key")
    )
    members = {
        "epic": epics,
        "child": dated.join(as_parents, "parent_key"),
        "link": as_linkers.join(dated, "issue_key"),
    }
    return union_by_name(
        rows.withColumn("membership", lit(how)) for how, rows in members.items()
    )


def task_rows(
    issues: DataFrame, project_keys: Sequence[str] | None, browse_url: str = BROWSE_URL
) -> DataFrame:
    """The epics' members with their dates and label, and a `reject_reason` where dates lack."""
    rows = get_epic_members(issues, project_keys).withColumns(
        {
            "task": col("issue_key"),
            "task_start": col("start"),
            "task_finish": coalesce("due", "project_finish"),
            "title": concat_ws(": ", "issue_type", "summary"),
        }
    )
    missing = {"no_start": isnull("task_start"), "no_due": isnull("task_finish")}
    return rows.select(
        "project",
        "task",
        "membership",
        *DATE_COLUMNS,
        concat(lit(f'<a href="{browse_url}'), "task", lit('">'), "title").alias(
            "label"
        ),
        first_failed_rule(missing).alias("reject_reason"),
        "title",
        "owner_name",
        "percent_done",
    )


def with_progress(rows: DataFrame) -> DataFrame:
    """The accepted task rows with their `task_percent` and `project_percent`.

    Wherever an epic appears, it shows the mean of its project's other rows. Without such a mean
    it shows 0, provided that its own row was accepted. Means do not cascade further.
    """
    accepted = rows.filter(isnull("reject_reason"))
    mean = rounded_mean(when(~_is_epic_row(), col("percent_done")), 0).cast("int")
    has_own_row = bool_or(_is_epic_row())
    epics = accepted.groupBy("project").agg(
        mean.alias("mean"), has_own_row.alias("own")
    )
    progress = materialize(
        epics.selectExpr(
            "project",
            "coalesce(mean, if(own, 0, NULL)) AS epic_percent",
            "if(own, coalesce(mean, 0), NULL) AS project_percent",
        ),
        "progress",
    )
    return (
        accepted.join(
            progress.selectExpr("project AS task", "epic_percent"), "task", "left"
        )
        .join(progress.drop("epic_percent"), "project", "left")
        .withColumn("task_percent", coalesce("epic_percent", "percent_done"))
        .drop("epic_percent")
    )


def number_tasks(tasks: DataFrame) -> DataFrame:
    """The task table, numbered within each project: the epic first, then by issue key."""
    shown = (*DATE_COLUMNS, "label", "task_percent", "project_percent")
    order = [~_is_epic_row(), "task"]
    numbered = with_group_row_number(
        tasks.select("project", "task", *shown), ["project"], order, "row_num"
    )
    return numbered.select("project", col("row_num").cast("int"), "task", *shown)


def publish_timeline(
    issues: DataFrame,
    project_keys: Sequence[str] | None,
    output: str,
    database: Database | None = None,
) -> Timeline:
    """Replace the task table in the store at `output`, and in `database` if one is given."""
    rows = materialize(
        task_rows(issues, project_keys).drop("title", "owner_name"), "task-rows"
    )
    rejected = rows.dropna(subset="reject_reason").select(
        "project", "task", "reject_reason"
    )
    with Store(issues.sparkSession, output).commit() as commit:
        timeline = Timeline(
            commit.write("tasks", number_tasks(with_progress(rows))),
            commit.write("rejected", rejected),
        )
        if database:
            replace_rows(timeline.tasks, database, "tasks")
    return timeline


def build_gantt_series(
    issues: DataFrame, project_keys: Sequence[str] | None
) -> DataFrame:
    """One row per project with its tasks nested in chart order, as a chart library takes them.

    A row is as large as its project. Where one may be too large for that, use `gantt_pages`.
    """
    return _collect_bars(_build_gantt_bars(issues, project_keys), ["project"])


def build_gantt_pages(
    issues: DataFrame,
    project_keys: Sequence[str] | None,
    tasks_per_page: int = TASKS_PER_PAGE,
) -> DataFrame:
    """`gantt_series` cut into numbered pages, so that no row or task holds a whole project."""
    numbered = with_group_row_number(
        _build_gantt_bars(issues, project_keys), ["project"], _BAR_ORDER, "row_num"
    )
    page_no = expr(f"(row_num - 1) div {tasks_per_page:d} + 1")
    return _collect_bars(
        numbered.withColumn("page_no", page_no), ["project", "page_no"]
    )


def _build_gantt_bars(
    issues: DataFrame, project_keys: Sequence[str] | None
) -> DataFrame:
    rows = materialize(task_rows(issues, project_keys).drop("label"), "task-rows")
    is_member = ~_is_epic_row()
    bar = struct(
        concat_ws(" - ", "task", when(is_member, col("title"))).alias("name"),
        col("task").alias("id"),
        when(is_member, col("project")).alias("parent"),
        col("owner_name").alias("owner"),
        col("task_start").alias("start_date"),
        col("task_finish").alias("end_date"),
        expr("cast(task_percent * 0.01 AS decimal(12,2))").alias("completed"),
    )
    tasks = with_progress(rows)
    return tasks.select(
        "project", is_member.alias("is_member"), "task", bar.alias("bar")
    )


def _collect_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    in_order = sort_array(collect_list(struct(*_BAR_ORDER, "bar")))
    return bars.groupBy(*keys).agg(
        count("*").cast("int").alias("task_count"), in_order["bar"].alias("tasks")
    )


def _is_epic_row() -> Column:
    return col("task") == col("project")
