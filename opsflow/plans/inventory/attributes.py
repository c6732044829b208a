"""Export saved instance listings to TSV, preserving every attribute regardless of its name."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    explode_outer,
    expr,
    flatten,
    from_json,
    lit,
    map_keys,
    monotonically_increasing_id,
    posexplode,
)

from opsflow.functions.sql_text import quoted, sql_array, sql_literal
from opsflow.operators import json_objects
from opsflow.operators.columns import union_by_name, with_computed_once
from opsflow.operators.filters import keep_values
from opsflow.operators.keyed import spread
from opsflow.operators.ordering import with_group_row_number
from opsflow.plans.inventory.listings import LISTED_STATES
from opsflow.sinks.exports import read_tsv, write_tsv
from opsflow.sources.binary_files import list_files, read_files
from opsflow.storage import empty_table, materialize

_SCOPE_KEYS = ["profile_name", "region_name"]
_SCOPE_HEADERS = ["profile", "region"]
_POSITION_KEYS = [*_SCOPE_KEYS, "list_position"]
_CELL_SCHEMA = """resource_type string, profile_name string, region_name string, list_position bigint,
            attribute string, cell_text string, cell_json string"""


@dataclass(frozen=True)
class ListingSpec:
    """The JSON fields an export uses to locate and sort instances.

    `lists` is the path of nested arrays from a response to its instances. `identifier`, `created`
    and `state` are dotted paths within an instance. If `state` is set, only running and stopped
    instances are exported.
    """

    resource_type: str
    lists: Sequence[str]
    identifier: str
    created: str
    state: str | None = None


# Field names as they appear in the service's responses.
SERVICE_SPECS = (
    ListingSpec(
        "ec2", ("Reservations", "Instances"), "InstanceId", "LaunchTime", "State.Name"
    ),
    ListingSpec("rds", ("DBInstances",), "DBInstanceIdentifier", "InstanceCreateTime"),
)


@dataclass(frozen=True)
class TypeExport:
    """The output folder, attribute names and instances of one exported resource type.

    `attributes` lists the columns that follow the profile and region columns.
    """

    resource_type: str
    folder: str
    attributes: Sequence[str]
    instances: DataFrame

    def cells(self) -> DataFrame:
        """Read back the non-empty cells: scalars as `cell_text`, nested values as `cell_json`."""
        columns = [f"cell_{index}" for index in range(len(self.attributes))]
        exported = read_tsv(
            self.instances.sparkSession, self.folder, [*_SCOPE_KEYS, *columns]
        )
        sort_keys = {
            "file": col("_metadata.file_name"),
            "line": monotonically_increasing_id(),
        }
        exported = exported.withColumns(
            {**sort_keys, "values": expr(sql_array(columns))}
        ).drop(*columns)
        numbered = with_group_row_number(
            materialize(exported, "exported"),
            _SCOPE_KEYS,
            [*sort_keys],
            "list_position",
        )
        nested_attributes = self.instances.select(*_POSITION_KEYS, "nested").fillna("")
        names_sql = sql_array(map(sql_literal, self.attributes))
        unpivot_sql = f"inline(arrays_zip({names_sql}, values)) AS (attribute, cell)"
        cells = numbered.join(nested_attributes, _POSITION_KEYS).selectExpr(
            *_POSITION_KEYS, "nested", unpivot_sql
        )
        return cells.filter("cell <> ''").selectExpr(
            f"{sql_literal(self.resource_type)} AS resource_type",
            *_POSITION_KEYS,
            "attribute",
            "if(array_contains(nested, attribute), NULL, cell) AS cell_text",
            "if(array_contains(nested, attribute), cell, NULL) AS cell_json",
        )


@dataclass(frozen=True)
class AttributeExport:
    """The exports of resource types with instances, and any responses that are not JSON objects."""

    types: Sequence[TypeExport]
    unreadable: DataFrame

    def cells(self) -> DataFrame:
        """Read back the non-empty cells of all resource types."""
        empty_df = empty_table(self.unreadable.sparkSession, _CELL_SCHEMA)
        return union_by_name([empty_df, *(export.cells() for export in self.types)])


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read each response at `folder/<profile>/<account>/<region>/<page>.json` as text."""
    files = read_files(spread(list_files(spark, folder), "path"), folder)
    return files.selectExpr(
        "split_part(path, '/', -4) AS profile_name",
        "split_part(path, '/', -2) AS region_name",
        "path AS response_id",
        "string(content) AS response",
    )


def export_attributes(
    responses: DataFrame,
    output_dir: str,
    profiles: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    specs: Sequence[ListingSpec] = SERVICE_SPECS,
    epoch: int | None = None,
) -> AttributeExport:
    """Write `<epoch>_<type>_instances` under `output_dir`, newest first per profile and region.

    Every field found in any instance of the type becomes a column, and field names are
    case-sensitive. Arrays and objects are written as JSON; missing and null values as empty cells.
    """
    filtered = keep_values(responses, col("profile_name"), profiles)
    filtered = keep_values(filtered, col("region_name"), regions)
    is_readable = json_objects.json_kind("response").eqNullSafe("object")
    pages = materialize(filtered.withColumn("readable", is_readable), "responses")
    epoch, exports = epoch or int(time.time()), []
    for spec in specs:
        instances = materialize(
            _parse_instances(pages.filter("readable"), spec), "instances"
        )
        attribute_rows = (
            instances.select(explode_outer(map_keys("cells"))).distinct().collect()
        )
        if attribute_rows:
            attributes = sorted(name for (name,) in attribute_rows if name is not None)
            cell_exprs = (
                f"cells[{sql_literal(name)}] AS _{index}"
                for index, name in enumerate(attributes)
            )
            folder = f"{output_dir}/{epoch}_{spec.resource_type}_instances"
            wide_df = instances.orderBy(_POSITION_KEYS).selectExpr(
                *_SCOPE_KEYS, *cell_exprs
            )
            write_tsv(wide_df, folder, [*_SCOPE_HEADERS, *attributes])
            exports.append(
                TypeExport(spec.resource_type, folder, attributes, instances)
            )
    return AttributeExport(
        exports, pages.filter("NOT readable").select(*_SCOPE_KEYS, "response_id")
    )


def _parse_instances(pages: DataFrame, spec: ListingSpec) -> DataFrame:
    """Return each instance's list position, `cells` keyed by field and `nested` field names."""
    instance = posexplode(_extract_instance_json(spec.lists)).alias(
        "instance_no", "instance"
    )
    rows = pages.select(*_SCOPE_KEYS, "response_id", instance)
    rows = json_objects.with_parsed_object(rows, "instance", "parsed").dropna(
        subset="parsed"
    )

    def extract_text(path: str) -> Column:
        return expr(json_objects.token_text_sql(json_objects.token_sql("parsed", path)))

    if spec.state:
        rows = keep_values(rows, extract_text(spec.state), LISTED_STATES)
    # Treat timestamps without an offset as UTC.
    timestamp_candidates = concat(extract_text(spec.created), lit("Z")), extract_text(
        spec.created
    )
    is_nested = "left(member.token, 1) IN ('{', '[')"
    json_sql = json_objects.token_json_sql("member.token")
    text_sql = json_objects.token_text_sql("member.token")
    cell_sql = f"struct(member.name, if({is_nested}, {json_sql}, {text_sql}))"
    instances = with_computed_once(
        rows, "members", json_objects.members("parsed")
    ).select(
        *_SCOPE_KEYS,
        coalesce(
            *(candidate.try_cast("timestamp") for candidate in timestamp_candidates)
        ).alias("created"),
        extract_text(spec.identifier).alias("identifier"),
        "response_id",
        "instance_no",
        expr(f"map_from_entries(transform(members, member -> {cell_sql})) AS cells"),
        expr(f"filter(members, member -> {is_nested}).name AS nested"),
    )
    sort_keys = [desc_nulls_last("created"), asc_nulls_last("identifier")]
    sort_keys += ["response_id", "instance_no"]
    numbered = with_group_row_number(instances, _SCOPE_KEYS, sort_keys, "list_position")
    return numbered.select(*_POSITION_KEYS, "cells", "nested")


def _extract_instance_json(array_fields: Sequence[str]) -> Column:
    """Extract the elements of the innermost arrays of `response` as JSON strings, in order."""
    schema = "string"
    for name in reversed(array_fields):
        schema = f"struct<{quoted(name)}: array<{schema}>>"
    elements = from_json("response", schema)[array_fields[0]]
    for name in array_fields[1:]:
        elements = flatten(array_compact(elements[name]))
    return elements
