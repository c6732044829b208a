"""Roster jobs that run on the `roster_sheets` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.operators.keyed import spread
from opsflow.plans.rosters import layouts, reconcile, sheets
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of all uploads with their column headings."""
    return sheets.explode_non_empty_cells(
        sheets.read_upload_rows(_read_repartitioned_sheets(spark, data_dir))
    )


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that are corrupt or missing the expected sheet."""
    return sheets.find_unreadable_uploads(
        sheets.read_upload_rows(_read_repartitioned_sheets(spark, data_dir))
    )


def master_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user records from all master sheets."""
    return sheets.parse_master_records(_read_sheets(spark, data_dir))


def roster_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform uploaded rows to the common roster schema."""
    parsed_df = layouts.apply_layouts(
        sheets.read_upload_rows(_read_repartitioned_sheets(spark, data_dir))
    )
    return layouts.roster_rows(parsed_df).drop("org_name")


def roster_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each upload's new users to a workbook, and return them."""
    output_path = scratch_folder(spark, "rosters")
    return reconcile.export_differences(
        _read_rosters(spark, data_dir), output_path
    ).new_users


def roster_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and user counts for each upload."""
    rosters = _read_rosters(spark, data_dir)
    return reconcile.compute_run_counts(rosters, reconcile.new_users(rosters))


def roster_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user IDs shared by multiple people within an organisation."""
    return reconcile.find_id_collisions(_read_rosters(spark, data_dir))


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_sheets")


def _read_repartitioned_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    # Workbooks are small on disk but slow to parse, so distribute them evenly across partitions.
    return spread(_read_sheets(spark, data_dir), "sheet_id")


def _read_rosters(spark: SparkSession, data_dir: str) -> reconcile.Rosters:
    return reconcile.Rosters.read(
        _read_repartitioned_sheets(spark, data_dir), _read_sheets(spark, data_dir)
    )
