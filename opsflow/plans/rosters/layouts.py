"""Map customer-specific workbook layouts to a common roster schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, coalesce, col, lit, size, struct, when

from opsflow.functions.text import split_person_name
from opsflow.operators.columns import with_computed_once
from opsflow.operators.filters import first_failed_rule
from opsflow.plans.rosters.sheets import MASTER_COLUMNS, cell

ROSTER_COLUMNS = (*MASTER_COLUMNS, "supervisor")
OK = "ok"


@dataclass(frozen=True)
class Layout:
    """A workbook's required headings and their mapping to the roster schema.

    `to_roster` takes one column per heading and returns roster columns, plus an optional
    `reject_reason`. Omitted columns default to null.
    """

    headings: Sequence[str]
    to_roster: Callable[..., Mapping[str, Column]]


def _map_full_name_layout(
    name: Column, location: Column, job_title: Column, email: Column, team: Column
) -> dict[str, Column]:
    return {
        **split_person_name(name),
        "location_id": location,
        "email": email,
        "job_title": job_title,
        "team": team,
        "reject_reason": when(name.isNull() | ~name.contains(","), "bad_name"),
    }


def _map_email_layout(
    email: Column,
    first: Column,
    last: Column,
    job_title: Column,
    team: Column,
    supervisor: Column,
) -> dict[str, Column]:
    return {
        "user_id": email,
        "first_name": first,
        "last_name": last,
        "location_id": lit("Main Campus"),
        "email": email,
        "job_title": job_title,
        "team": team,
        "supervisor": supervisor,
    }


LAYOUTS = {
    "layout_a": Layout(
        ("Name", "Loc", "Job Title", "Email", "Org Level 1"), _map_full_name_layout
    ),
    "layout_b": Layout(
        (
            "Email ID",
            "First Name",
            "Last Name",
            "Job Title",
            "Group",
            "Supervisor Name",
        ),
        _map_email_layout,
    ),
}


def with_org_layouts(df: DataFrame, org_layouts: Mapping[str, str]) -> DataFrame:
    """Override the `layout` column for the organisations listed in `org_layouts`."""
    layout = col("layout")
    for org_name, name in org_layouts.items():
        layout = when(col("org_name") == org_name.lower(), name).otherwise(layout)
    return df.withColumn("layout", layout)


def apply_layouts(df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS) -> DataFrame:
    """Return each row with its upload's `status` and a `roster` struct.

    `roster` is null for header rows and for uploads whose status is not 'ok'.
    """

    def build_roster_struct(layout: Layout) -> Column:
        mapped_columns = layout.to_roster(*map(cell, layout.headings))
        null_string = lit(None).cast("string")
        field_names = (*ROSTER_COLUMNS, "reject_reason")
        return struct(
            *(mapped_columns.get(name, null_string).alias(name) for name in field_names)
        )

    is_usable = (col("row_no") > 1) & (col("status") == OK)
    roster = when(is_usable, _select_by_layout(layouts, build_roster_struct))
    parsed_df = with_computed_once(
        df.withColumn("status", _status_expr(layouts)), "roster", roster
    )
    return parsed_df.select(
        "sheet_id", "row_no", "org_name", "file_name", "status", "roster"
    )


def get_upload_status(parsed_df: DataFrame) -> DataFrame:
    """Return one row per upload with its validation status.

    The status is 'unknown_layout', 'unreadable', 'no_sheet', 'missing_header' or 'ok'.
    """
    return parsed_df.filter("row_no = 1").select(
        "sheet_id", "org_name", "file_name", "status"
    )


def roster_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the roster rows of 'ok' uploads, with `reject_reason` set on invalid rows."""
    return parsed_df.dropna(subset="roster").select(
        "sheet_id", "row_no", "org_name", "roster.*"
    )


def _select_by_layout(
    layouts: Mapping[str, Layout], build_expr: Callable[[Layout], Column]
) -> Column:
    """Select the expression for each row's layout, or null if the layout is unknown."""
    branches = (
        when(col("layout") == name, build_expr(layouts[name])) for name in layouts
    )
    return coalesce(*branches)


def _status_expr(layouts: Mapping[str, Layout]) -> Column:
    required_headings = _select_by_layout(
        layouts, lambda layout: lit(list(layout.headings))
    )
    violations = {
        "unknown_layout": required_headings.isNull(),
        "unreadable": col("sheet_status") == "unreadable",
        "no_sheet": col("sheet_status") == "no_sheet",
        "missing_header": size(array_except(required_headings, "header")) > 0,
    }
    return coalesce(first_failed_rule(violations), lit(OK))
