"""Read saved API responses and uploaded files into the input table schemas.

Each response is one raw JSON file, as returned by the service or its CLI. Metadata missing from
the payload, such as the account it belongs to, is taken from the parent folder names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    current_timestamp,
    element_at,
    from_json,
    inline,
    lit,
    map_entries,
    map_filter,
    regexp_substr,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from opsflow.operators.keyed import last_per_key, spread
from opsflow.operators.ordering import with_row_number
from opsflow.sources.binary_files import list_files, read_files
from opsflow.sources.json_files import decoded_name, read_typed
from opsflow.sources.tables import SCHEMAS

# Schemas of the fields to read. Names follow the source APIs; order follows the input tables.
_METRIC_TYPE = "struct<Amount: string, Unit: string>"
_TAGS_TYPE = "array<struct<Key: string, Value: string>>"
_BILLING_PAGE_SCHEMA = f"""
    ResultsByTime array<struct<
        TimePeriod: struct<Start: string, End: string>,
        Estimated: boolean,
        Groups: array<struct<
            Keys: array<string>,
            Metrics: struct<AmortizedCost: {_METRIC_TYPE},
                            BlendedCost: {_METRIC_TYPE},
                            UnblendedCost: {_METRIC_TYPE}>>>>>"""
_INSTANCE_PAGE_SCHEMA = f"""
    Reservations array<struct<ReservationId: string, Instances: array<struct<
        InstanceId: string, InstanceType: string, KeyName: string, LaunchTime: timestamp,
        State: struct<Name: string>, PublicIpAddress: string, PrivateIpAddress: string,
        Tags: {_TAGS_TYPE}>>>>,
    DBInstances array<struct<
        DBInstanceIdentifier: string, DBInstanceClass: string, Engine: string,
        DBInstanceStatus: string, InstanceCreateTime: timestamp, TagList: {_TAGS_TYPE}>>"""
_ISSUE_PAGE_SCHEMA = (
    "names map<string, string>, issues array<struct<key: string, fields: string>>"
)
_ISSUE_FIELDS_SCHEMA = """
    project struct<key: string>, issuetype struct<name: string>, status struct<name: string>,
    summary string, parent struct<key: string>, duedate string, progress struct<percent: int>,
    assignee struct<displayName: string>,
    issuelinks array<struct<type: struct<name: string>, inwardIssue: struct<key: string>,
                            outwardIssue: struct<key: string>>>"""
_CUSTOM_FIELD_PREFIX = "customfield_"


def read_cost_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read `cost_responses` from billing pages at `folder/<account>/<run epoch>/<page>.json`."""
    pages = _read_pages(
        spark, folder, _BILLING_PAGE_SCHEMA, ["account_id", "run_timestamp"]
    )
    page_no = regexp_substr("file_name", lit(r"\d+")).try_cast("int")
    return _conform_to_schema(
        pages, "cost_responses", page_no=page_no, results_by_time=col("ResultsByTime")
    )


def read_inventory_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read `inventory_responses` from `folder/<profile>/<account>/<region>/<page>.json`."""

    def flatten_instance_states(reservation: Column) -> Column:
        instances = transform(
            reservation["Instances"],
            lambda instance: instance.withField("State", instance["State"]["Name"]),
        )
        return reservation.withField("Instances", instances)

    return _conform_to_schema(
        _read_pages(
            spark,
            folder,
            _INSTANCE_PAGE_SCHEMA,
            ["profile_name", "account_id", "region_name"],
        ),
        "inventory_responses",
        reservations=transform("Reservations", flatten_instance_states),
        db_instances=col("DBInstances"),
    )


def read_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Read `tracker_issues` from issue search pages requested with `names` expanded.

    Custom field IDs differ between trackers, so each field's display name is looked up in its
    page. Issues are deduplicated by key, keeping the record from the most recently saved page.
    """
    issues = _read_pages(spark, folder, _ISSUE_PAGE_SCHEMA, []).select(
        "*", inline("issues")
    )
    non_null_custom_fields = map_filter(
        from_json("fields", "map<string, string>"),
        lambda field_id, value: field_id.startswith(_CUSTOM_FIELD_PREFIX)
        & value.isNotNull(),
    )
    custom_fields = transform(
        map_entries(non_null_custom_fields),
        lambda field: struct(field["key"], col("names")[field["key"]], field["value"]),
    )
    order_by = ["fetched_at", "file_name"]
    parsed_df = issues.select(
        "key",
        *order_by,
        custom_fields.alias("custom_fields"),
        from_json("fields", _ISSUE_FIELDS_SCHEMA).alias("known"),
    )
    return _conform_to_schema(
        last_per_key(parsed_df, ["key"], order_by).select(
            "key", "custom_fields", "known.*"
        ),
        "tracker_issues",
        issue_key=col("key"),
        project_key=col("project.key"),
        issue_type=col("issuetype.name"),
        status_name=col("status.name"),
        parent_key=col("parent.key"),
        due_date=col("duedate"),
        percent_done=col("progress.percent"),
        owner_name=col("assignee.displayName"),
        issue_links=arrays_zip(
            "issuelinks.type.name",
            "issuelinks.inwardIssue.key",
            "issuelinks.outwardIssue.key",
        ),
    )


def read_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `roster_sheets` from the files at `folder/<org>/<kind>/<file>`.

    `<kind>` is the layout of an uploaded workbook, or `master` for a JSON response whose `values`
    hold a master sheet. A master sheet that cannot be parsed fails the job, since all of its
    users would otherwise be treated as new.
    """
    listing_df = with_row_number(list_files(spark, folder), ["path"], "sheet_id")
    files_df = read_files(spread(listing_df, "sheet_id"), folder)
    sheets_df = files_df.withColumns(
        _extract_trailing_segments(col("path"), ["org_name", "sheet_kind", "file_name"])
    )
    is_master = col("sheet_kind") == "master"
    content = col("content")
    master = from_json(
        when(is_master, content.cast("string")),
        "values array<array<string>>",
        {"mode": "FAILFAST"},
    )
    return _conform_to_schema(
        sheets_df,
        "roster_sheets",
        received_at=current_timestamp(),
        workbook=when(~is_master, content),
        grid=master["values"],
    )


def _read_pages(
    spark: SparkSession, folder: str, schema: str, folder_columns: Sequence[str]
) -> DataFrame:
    """Read JSON pages, adding path columns and a `response_id` hashed from those columns alone."""
    path_columns = _extract_trailing_segments(
        col("_metadata.file_path"), [*folder_columns, "file_name"]
    )
    pages = read_typed(spark, [folder], schema).select(
        "*",
        col("_metadata.file_modification_time").alias("fetched_at"),
        *(decoded_name(segment).alias(name) for name, segment in path_columns.items()),
    )
    return pages.withColumn("response_id", xxhash64(*path_columns))


def _extract_trailing_segments(path: Column, names: Sequence[str]) -> dict[str, Column]:
    segments = split(path, "/")
    return {
        name: element_at(segments, index)
        for index, name in enumerate(names, -len(names))
    }


def _conform_to_schema(df: DataFrame, table: str, **overrides: Column) -> DataFrame:
    """Cast to the table's schema, taking each column from `overrides` or else from `df` by name.

    Nested fields are matched by position.
    """
    return df.select(
        *(
            overrides.get(field.name, col(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(SCHEMAS[table])
        )
    )
