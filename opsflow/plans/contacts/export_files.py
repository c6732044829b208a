"""Sync raw contact exports: JSON arrays of objects with no fixed schema, processed in file order.

Large files are read in chunks, so every step is distributed across the cluster.
"""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    posexplode,
    reverse,
    sequence,
    transform_values,
    when,
)

from opsflow.functions.text import is_non_empty
from opsflow.functions.times import iso_to_epoch_ms
from opsflow.operators import json_objects
from opsflow.operators.columns import with_computed_once
from opsflow.operators.filters import first_failed_rule
from opsflow.operators.keyed import skew_aware_join, spread
from opsflow.operators.ordering import with_row_number, with_group_row_number
from opsflow.plans.contacts.sync import (
    DATE_COLUMN_MARKER,
    EMAIL_COLUMN,
    ContactSync,
    batch_payload,
    assign_batch_positions,
)
from opsflow.sinks.outbox import Outbox
from opsflow.sources.json_arrays import read_array_chunks
from opsflow.storage import materialize, materialize_with_count

_POSITION_KEYS = ["file", "file_position"]
_BATCH_KEYS = ["file", "batch_no"]
_MISSING_KEY_REASON = "no_key_member"


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each `file` under `paths` as JSON array chunks: `content` at offset `elements_before`."""
    return read_array_chunks(spark, paths)


def sync_export_files(
    files: DataFrame,
    outbox_path: str,
    key: str = EMAIL_COLUMN,
    honor_offset: bool = False,
) -> ContactSync:
    """Write contacts to an outbox, batching each file separately and preserving record order.

    Every field except `key` becomes a property. Dates are converted to epoch milliseconds, and the
    converted value overwrites fields of the same name in nested objects. Records with a null key
    or an unparsable date go to the outbox's `rejected` table. A file that is not a JSON array, or
    a record missing the key field, fails the job before any batch is written.

    `files` holds chunks from `read_export_files`, or one row per `file` with its full `content`.
    """
    if "elements_before" not in files.columns:
        files = files.withColumn("elements_before", lit(0))
    elements = from_json("content", "array<string>", {"mode": "FAILFAST"})
    records = files.select("*", posexplode(elements).alias("place", "record"))
    records = records.withColumn("file_position", expr("elements_before + place + 1L"))
    validated = _validate_records(records, key, honor_offset)
    is_missing_key = col("reject_reason") == _MISSING_KEY_REASON
    validated, missing_key_count = materialize_with_count(
        validated, "records", is_missing_key
    )
    if missing_key_count:
        file, position = validated.filter(is_missing_key).select(_POSITION_KEYS).first()
        raise ValueError(f"record {position} of {file} has no member {key!r}")

    accepted = validated.filter(isnull("reject_reason"))
    numbered = with_group_row_number(accepted, ["file"], ["file_position"], "position")
    file_totals = accepted.groupBy("file").count()
    total = col("count")
    batched = skew_aware_join(numbered, file_totals, "file").withColumns(
        assign_batch_positions(col("position"), total)
    )
    contact_json = _build_contact_json(key).alias("contact_json")
    output_columns = [
        *_POSITION_KEYS,
        "batch_no",
        "batch_position",
        "email",
        "property_names",
        contact_json,
    ]
    contacts = materialize(batched.select(output_columns), "contacts")

    batch_numbers = sequence(lit(1), assign_batch_positions(total, total)["batch_no"])
    batches = file_totals.select("file", explode(batch_numbers).alias("batch_no"))
    payloads = spread(contacts, *_BATCH_KEYS).groupBy(_BATCH_KEYS)
    payloads = payloads.agg(count("*").cast("int").alias("contacts"), batch_payload())
    rejected = validated.dropna(subset="reject_reason").select(
        *_POSITION_KEYS, "reject_reason", "record"
    )
    messages = with_row_number(batches, _BATCH_KEYS, "message_no").join(
        payloads, _BATCH_KEYS
    )
    outbox = Outbox(files.sparkSession, outbox_path)
    outbox.fill(messages, rejected=rejected)
    return ContactSync(outbox, contacts, rejected)


def _validate_records(records: DataFrame, key: str, honor_offset: bool) -> DataFrame:
    """Add each record's `email`, `property_names`, converted `dates` and any `reject_reason`."""
    parsed = json_objects.with_parsed_object(records, "record", "parsed")
    parsed = with_computed_once(
        parsed, "members", reverse(json_objects.members("parsed"))
    )
    # Objects and arrays fall back to their raw token, which is non-empty and never a valid date.
    text_sql = f"coalesce({json_objects.token_text_sql('member.token')}, member.token)"
    text_by_name = expr(
        f"map_from_entries(transform(members, member -> struct(member.name, {text_sql})))"
    )
    parsed = with_computed_once(parsed, "texts", text_by_name)

    def convert_date_to_json(name: Column, date: Column) -> Column:
        millis = iso_to_epoch_ms(date, honor_offset).cast("string")
        return (
            when(is_non_empty(date), millis).when(date.isNull(), "null").otherwise('""')
        )

    dates = map_filter(
        "texts", lambda name, text: name.contains(DATE_COLUMN_MARKER) & (name != key)
    )
    parsed = with_computed_once(
        parsed, "dates", transform_values(dates, convert_date_to_json)
    )
    invalid_date_field = get(
        map_keys(map_filter("dates", lambda name, value: value.isNull())), 0
    )
    email = col("texts")[key]
    has_key = map_contains_key("texts", key).eqNullSafe(True)
    reject_rules = {_MISSING_KEY_REASON: ~has_key, "no_email": email.isNull()}
    reason = coalesce(
        first_failed_rule(reject_rules), concat(lit("bad_"), invalid_date_field)
    )
    return parsed.select(
        *_POSITION_KEYS,
        "record",
        "dates",
        email.alias("email"),
        array_remove("members.name", key).alias("property_names"),
        reason.alias("reject_reason"),
    )


def _build_contact_json(key: str) -> Column:
    """Build the contact JSON in an Arrow UDF, as no Spark built-in edits arbitrarily nested JSON."""

    def serialize_contact(record: str, dates: list[tuple[str, str]]) -> str:
        converted = {name: json.loads(value) for name, value in dates}

        def replace_dates(fields: dict) -> dict:
            return fields | {
                name: converted[name] for name in converted.keys() & fields.keys()
            }

        fields = json.loads(record, object_hook=replace_dates)
        email = fields.pop(key)
        properties = [
            {"property": name, "value": value} for name, value in fields.items()
        ]
        return json.dumps(
            {"email": email, "properties": properties}, separators=(",", ":")
        )

    @arrow_udf("string")
    def serialize_contacts(records: pa.Array, dates: pa.Array) -> pa.Array:
        return pa.array(
            map(serialize_contact, records.to_pylist(), dates.to_pylist()), pa.string()
        )

    return serialize_contacts("record", "dates")
