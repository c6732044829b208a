"""Convert contacts to property lists and write them to an outbox in batches.

An export has a `record_id` column that defines the row order, a key column containing the email,
and any number of other columns, which become properties. Columns with `_date` in their name are
sent as epoch milliseconds.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    when,
)

from opsflow.functions.sql_text import quoted, sql_literal
from opsflow.functions.text import is_non_empty
from opsflow.functions.times import iso_to_epoch_ms
from opsflow.operators.filters import first_failed_rule
from opsflow.operators.keyed import spread
from opsflow.operators.ordering import with_row_number
from opsflow.sinks.exports import JSON_OPTIONS, json_array, nested_columns
from opsflow.sinks.outbox import Outbox

EMAIL_COLUMN = "technical_contact_email"
RECORD_ID = "record_id"
DATE_COLUMN_MARKER = "_date"

# The CRM accepts fewer than 1000 contacts per request. Larger exports are sent in batches of 900.
SINGLE_BATCH_LIMIT = 1000
BATCH_SIZE = 900


@dataclass(frozen=True)
class ContactSync:
    """Sync result: the outbox, accepted contacts with batch positions, and rejected records."""

    outbox: Outbox
    contacts: DataFrame
    rejected: DataFrame


def unpivot_contact_properties(
    export_df: DataFrame, key: str = EMAIL_COLUMN, honor_offset: bool = False
) -> DataFrame:
    """Return one row per contact and property, with values cast to strings.

    Contacts without an email are dropped. Unparseable dates are flagged in `bad_date`.
    """
    property_names = _property_names(export_df, key)
    stack_args = ", ".join(
        f"{sql_literal(name)}, string({quoted(name)})" for name in property_names
    )
    unpivoted_df = export_df.filter(isnotnull(quoted(key))).selectExpr(
        RECORD_ID,
        f"{quoted(key)} AS email",
        f"stack({len(property_names)}, {stack_args}) AS (property, given)",
    )
    raw_value = col("given")
    is_date = col("property").contains(DATE_COLUMN_MARKER) & is_non_empty(raw_value)
    value = when(
        is_date, iso_to_epoch_ms(raw_value, honor_offset).cast("string")
    ).otherwise(raw_value)
    return (
        unpivoted_df.withColumn("property_value", value)
        .withColumn("bad_date", is_date & isnull("property_value"))
        .drop("given")
    )


def sync_contacts(
    export_df: DataFrame,
    outbox_path: str,
    key: str = EMAIL_COLUMN,
    honor_offset: bool = False,
) -> ContactSync:
    """Write contacts to an outbox as one JSON array per batch, preserving export order.

    Records with a null email or an unparseable date are written to the outbox's `rejected` table.
    """
    property_names = _property_names(export_df, key)
    date_columns = {
        name: iso_to_epoch_ms(_field(name).cast("string"), honor_offset)
        for name in property_names
        if DATE_COLUMN_MARKER in name
    }
    reject_rules = {"no_email": _field(key).isNull()}
    for name, epoch_ms in date_columns.items():
        reject_rules[f"bad_{name}"] = (
            is_non_empty(_field(name).cast("string")) & epoch_ms.isNull()
        )
    records_df = export_df.select(RECORD_ID, struct("*").alias("record"))
    validated_df = records_df.withColumn(
        "reject_reason", first_failed_rule(reject_rules)
    )
    is_accepted = isnull("reject_reason")
    # All outputs reuse one materialized sort. Accepted records sort first, so they are numbered from 1.
    validated_df = with_row_number(validated_df, [~is_accepted, RECORD_ID], "position")
    accepted_df = validated_df.filter(is_accepted)

    # Serialize after the shuffles, since a contact's JSON is several times larger than its record.
    batched_df = accepted_df.withColumns(
        assign_batch_positions(col("position"), lit(accepted_df.count()))
    )
    output_columns = [
        RECORD_ID,
        "batch_no",
        "batch_position",
        *_contact_columns(export_df, key, date_columns),
    ]
    rejected_df = validated_df.filter(~is_accepted).drop("position")
    outbox = Outbox(export_df.sparkSession, outbox_path)
    outbox.fill(
        _build_payloads(spread(batched_df, "batch_no").select(output_columns)),
        rejected=rejected_df,
    )
    return ContactSync(outbox, batched_df.select(output_columns), rejected_df)


def assign_batch_positions(
    position: Column, total_contacts: Column
) -> dict[str, Column]:
    """Map a contact's overall position to `batch_no` and `batch_position`. All are 1-based."""
    batch_size = when(
        total_contacts < SINGLE_BATCH_LIMIT, SINGLE_BATCH_LIMIT
    ).otherwise(BATCH_SIZE)
    return {
        "batch_no": call_function("div", position - 1, batch_size) + 1,
        "batch_position": ((position - 1) % batch_size + 1).cast("int"),
    }


def batch_payload() -> Column:
    """Aggregate a batch's `contact_json` values into a JSON array ordered by `batch_position`."""
    sorted_contacts = sort_array(collect_list(struct("batch_position", "contact_json")))
    return json_array(sorted_contacts["contact_json"]).alias("payload")


def build_delivery_report(outbox: Outbox) -> DataFrame:
    """Return each batch's size, record ID range, attempt count and delivery status."""
    return outbox.status().withColumnRenamed("message_no", "batch_no")


def _property_names(export_df: DataFrame, key: str) -> list[str]:
    for required_column in (key, RECORD_ID):
        if required_column not in export_df.columns:
            raise ValueError(f"the export has no column {required_column!r}")
    return [name for name in export_df.columns if name not in (key, RECORD_ID)]


def _field(name: str) -> Column:
    return col(f"record.{quoted(name)}")


def _contact_columns(
    export_df: DataFrame, key: str, date_columns: Mapping[str, Column]
) -> list[Column]:
    """Build the `email`, epoch-millisecond date and `contact_json` columns for a record."""
    property_names = _property_names(export_df, key)
    nested_names = nested_columns(export_df)

    def build_property(name: str) -> Column:
        # The VARIANT type lets a single array mix numbers, strings and objects.
        raw_value = _field(name)
        value = (
            to_variant_object(raw_value)
            if name in nested_names
            else raw_value.cast("variant")
        )
        if name in date_columns:
            value = coalesce(date_columns[name].cast("variant"), value)
        return struct(lit(name).alias("property"), value.alias("value"))

    email = _field(key).alias("email")
    contact = struct(
        email, array(*map(build_property, property_names)).alias("properties")
    )
    epoch_ms_columns = (
        epoch_ms.alias(name.replace(DATE_COLUMN_MARKER, "_ms"))
        for name, epoch_ms in date_columns.items()
    )
    return [
        email,
        *epoch_ms_columns,
        to_json(contact, JSON_OPTIONS).alias("contact_json"),
    ]


def _build_payloads(contacts_df: DataFrame) -> DataFrame:
    return contacts_df.groupBy(col("batch_no").alias("message_no")).agg(
        count("*").cast("int").alias("contacts"),
        F.min(RECORD_ID).alias("first_record_id"),
        F.max(RECORD_ID).alias("last_record_id"),
        batch_payload(),
    )
