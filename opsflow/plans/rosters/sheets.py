"""Parse uploaded workbooks and master sheets into rows.

Both share one input table. Rows with `sheet_kind` 'master' hold a `grid` of values. All other rows
are uploads, where `sheet_kind` identifies the layout of the `workbook`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    when,
)

from opsflow.functions import pairs
from opsflow.sources.workbooks import read_sheet_rows

MASTER = "master"
MASTER_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "location_id",
    "email",
    "job_title",
    "team",
)


def cell(heading: str) -> Column:
    """Return the cell in the first column named `heading`, or null if it is empty or missing."""
    return pairs.first_value(col("header"), col("cells"), heading)


def read_upload_rows(sheets_df: DataFrame) -> DataFrame:
    """Read the rows of each upload's `Sheet1`, with its `layout` and lowercased `org_name`."""
    uploads_df = sheets_df.filter(col("sheet_kind") != MASTER).selectExpr(
        "sheet_id",
        "lower(org_name) AS org_name",
        "sheet_kind AS layout",
        "file_name",
        "workbook",
    )
    return read_sheet_rows(uploads_df, "workbook")


def explode_non_empty_cells(rows_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell below the header, with its position and heading."""
    cells_df = rows_df.filter("row_no > 1").select(
        "sheet_id",
        "row_no",
        posexplode(arrays_zip("header", "cells")).alias("place", "pair"),
    )
    return cells_df.selectExpr(
        "sheet_id",
        "row_no",
        "place + 1 AS column_no",
        "pair.header",
        "pair.cells AS cell_text",
    ).dropna(subset="cell_text")


def find_unreadable_uploads(rows_df: DataFrame) -> DataFrame:
    """Return the uploads that failed to parse, with status 'unreadable' or 'no_sheet'."""
    return rows_df.filter("sheet_status <> 'ok'").select(
        "sheet_id", "file_name", "sheet_status"
    )


def parse_master_records(sheets_df: DataFrame) -> DataFrame:
    """Return one record per master grid row below the header, including blanks and duplicates.

    Missing cells default to ''. Columns that are absent from the header are null.
    """
    masters_df = sheets_df.filter(col("sheet_kind") == MASTER).withColumn(
        "header", get("grid", 0)
    )
    rows_df = masters_df.select("*", posexplode("grid").alias("place", "cells")).filter(
        "place > 0"
    )
    value_columns = (
        when(array_contains("header", name), coalesce(cell(name), lit(""))).alias(name)
        for name in MASTER_COLUMNS
    )
    return rows_df.select(
        "sheet_id", (col("place") + 1).alias("row_no"), "org_name", *value_columns
    )
