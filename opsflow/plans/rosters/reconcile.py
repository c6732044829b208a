"""Reconcile uploaded rosters against each organisation's master sheets."""

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    format_string,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
)

from opsflow.operators.keyed import skew_aware_join, with_key_exists
from opsflow.plans.rosters import layouts, sheets
from opsflow.plans.rosters.layouts import LAYOUTS, OK, ROSTER_COLUMNS, Layout
from opsflow.sinks.files import write_files
from opsflow.sinks.store import Store
from opsflow.sinks.workbooks import build_workbook_column
from opsflow.storage import materialize


@dataclass(frozen=True)
class Rosters:
    """Reconciliation inputs: upload statuses, roster rows and master record keys."""

    uploads: DataFrame
    roster: DataFrame
    masters: DataFrame

    @classmethod
    def read(
        cls,
        workbooks_df: DataFrame,
        master_sheets_df: DataFrame,
        known_layouts: Mapping[str, Layout] = LAYOUTS,
        org_layouts: Mapping[str, str] | None = None,
    ) -> "Rosters":
        """Load the inputs, parsing each workbook once and lowercasing organisation names."""
        rows_df = layouts.with_org_layouts(
            sheets.read_upload_rows(workbooks_df), org_layouts or {}
        )
        rows_df = materialize(layouts.apply_layouts(rows_df, known_layouts), "roster")
        key_exprs = ["lower(org_name) AS org_name", "user_id", "email"]
        master_keys_df = materialize(
            sheets.parse_master_records(master_sheets_df).selectExpr(*key_exprs),
            "master-keys",
        )
        return cls(
            layouts.get_upload_status(rows_df),
            layouts.roster_rows(rows_df),
            master_keys_df,
        )


@dataclass(frozen=True)
class ReconciliationResult:
    """The outputs written by a reconciliation run."""

    new_users: DataFrame
    files: DataFrame
    rejected: DataFrame
    counts: DataFrame


def new_users(rosters: Rosters) -> DataFrame:
    """Return valid roster rows with no email or user ID match in their organisation's masters."""
    unmatched_df = rosters.roster.filter(isnull("reject_reason"))
    for join_keys in (["org_name", "email"], ["org_name", "user_id"]):
        unmatched_df = skew_aware_join(
            unmatched_df,
            rosters.masters.select(join_keys).distinct(),
            join_keys,
            "left_anti",
        )
    # Each upload is one worksheet, so the format's row limit bounds the window partition size.
    upload_window = Window.partitionBy("sheet_id").orderBy(
        "location_id", "job_title", "row_no"
    )
    position = row_number().over(upload_window).alias("list_position")
    return unmatched_df.select(
        "sheet_id", "row_no", position, "org_name", *ROSTER_COLUMNS
    )


def compute_run_counts(rosters: Rosters, new_users_df: DataFrame) -> DataFrame:
    """Return each upload's status with counts of master, valid, rejected and new records."""
    master_counts_df = rosters.masters.groupBy("org_name").agg(
        count("*").alias("master_users")
    )
    roster_counts_df = rosters.roster.groupBy("sheet_id").agg(
        count_if(isnull("reject_reason")).alias("roster_users"),
        count("reject_reason").alias("rejected_rows"),
    )
    new_counts_df = new_users_df.groupBy("sheet_id").agg(count("*").alias("new_users"))
    count_columns = ["master_users", "roster_users", "rejected_rows", "new_users"]
    return (
        skew_aware_join(rosters.uploads, master_counts_df, "org_name")
        .join(roster_counts_df, "sheet_id", "left")
        .join(new_counts_df, "sheet_id", "left")
        .select("sheet_id", "org_name", "status", *count_columns)
        .fillna(0, count_columns)
    )


def find_id_collisions(rosters: Rosters) -> DataFrame:
    """Find user IDs with multiple emails within an organisation, which could mask new users."""
    user_keys = ["org_name", "user_id"]
    users_df = rosters.roster.dropna(subset=["user_id", "email"])
    collision_flags_df = users_df.groupBy(*user_keys).agg(
        (F.min("email") < F.max("email")).alias("varied")
    )
    collisions_df = skew_aware_join(
        users_df, collision_flags_df.filter("varied"), user_keys, "left_semi"
    )
    summary_df = collisions_df.groupBy(*user_keys).agg(
        sort_array(collect_set("email")).alias("emails"),
        count("*").alias("roster_rows"),
        count_distinct("sheet_id").alias("uploads"),
    )
    return with_key_exists(summary_df, rosters.masters, user_keys, "in_master")


def export_differences(
    rosters: Rosters, output_path: str, epoch: int | None = None
) -> ReconciliationResult:
    """Write one workbook of new users per valid upload, and commit the run's tables.

    Workbooks are written to `<output_path>/workbooks/<sheet_id>/<epoch>_<org>_difference_<file>`.
    """
    with Store(rosters.roster.sparkSession, output_path).commit() as commit:
        new_users_df = commit.write("new_users", new_users(rosters))
        workbooks_df = _build_difference_workbooks(
            rosters.uploads, new_users_df, epoch or int(time.time())
        )
        return ReconciliationResult(
            new_users_df,
            write_files(workbooks_df, f"{output_path}/workbooks"),
            commit.write("rejected", rosters.roster.dropna(subset="reject_reason")),
            commit.write("counts", compute_run_counts(rosters, new_users_df)),
        )


def _build_difference_workbooks(
    uploads_df: DataFrame, new_users_df: DataFrame, epoch: int
) -> DataFrame:
    row_struct = struct("list_position", array(*ROSTER_COLUMNS).alias("cells"))
    sheet_rows_df = new_users_df.groupBy("sheet_id").agg(
        sort_array(collect_list(row_struct))["cells"].alias("rows")
    )
    source_file = coalesce("file_name", lit("roster.xlsx"))
    output_file = format_string(f"{epoch:d}_%s_difference_%s", "org_name", source_file)
    return (
        uploads_df.filter(col("status") == OK)
        .join(sheet_rows_df, "sheet_id", "left")
        .select(
            "sheet_id",
            array(col("sheet_id").cast("string"), output_file).alias("place"),
            build_workbook_column(ROSTER_COLUMNS, coalesce("rows", array())).alias(
                "content"
            ),
        )
    )
