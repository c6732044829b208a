"""Project jobs that read the `tracker_issues` table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.plans.projects import hierarchy, timeline
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder

PROJECT_KEYS = ("SCRUM", "ACME")


def epic_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of open epics with their dates, flagging rows with missing dates."""
    rows = timeline.task_rows(_read_issues(spark, data_dir), PROJECT_KEYS)
    return rows.select(
        "project",
        "task",
        "membership",
        *timeline.DATE_COLUMNS,
        "label",
        "reject_reason"
    )


def project_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the task table and return it as stored."""
    output_dir = scratch_folder(spark, "timeline")
    return timeline.publish_timeline(
        _read_issues(spark, data_dir), PROJECT_KEYS, output_dir
    ).tasks


def issue_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completion through the issue hierarchy, from sub-tasks to initiatives."""
    return hierarchy.roll_up_hierarchy(_read_issues(spark, data_dir))


def epic_blocker_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every issue that blocks an open epic, directly or transitively."""
    return hierarchy.find_epic_blockers(_read_issues(spark, data_dir))


def schedule_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open, scheduled issue's slippage in days and the blocker that causes it."""
    return hierarchy.compute_schedule_slippage(_read_issues(spark, data_dir))


def _read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracker_issues")
