"""Shared definitions for clinical jobs: the envelope schema, served states and patient keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    sha2,
    to_json,
    translate,
    unhex,
)

from opsflow.functions import hl7
from opsflow.functions.times import parse_clock_time

# Envelope fields as named in the source feeds: seven metadata fields, then four raw segments.
ENVELOPE_FIELDS = (
    "patientId",
    "tenantId",
    "dob",
    "id",
    "updatedAt",
    "createdAt",
    "visitNumber",
    "MSH",
    "EVN",
    "PID",
    "PV1",
)
ENVELOPE_SCHEMA = ", ".join(f"{field} string" for field in ENVELOPE_FIELDS)
ENVELOPE_COLUMNS = tuple(field.lower() for field in ENVELOPE_FIELDS)

# Segments to parse: those in the envelope above, and the full set that feeds may send.
CORE_SEGMENTS = ("evn", "pid", "pv1")
ALL_SEGMENTS = tuple("pid pv1 pv2 pd1 evn in1 in2 obx al1 gt1 zpv dg1 nk1".split())

# The states whose patients are included, and the HL7 field that holds the patient's state.
SERVED_STATES = ("CA", "OR", "WA", "ID", "UT")
STATE = "PID-11.4"

# Patient IDs are unique only within a tenant.
PATIENT_KEYS = ["tenantid", "patientid"]

# Sort columns that order messages from oldest to newest.
RECENCY_ORDER = ["updated_at", "id", "object_key"]


def filter_by_states(
    messages_df: DataFrame, states: Sequence[str] = SERVED_STATES
) -> DataFrame:
    """Return the messages whose patient lives in one of `states`."""
    return messages_df.filter(lives_in(states))


def lives_in(states: Sequence[str] = SERVED_STATES) -> Column:
    """Check whether the patient lives in one of `states`; null if the state is missing."""
    return hl7.value(STATE).isin(list(states))


def envelope_digest() -> Column:
    """Return a 32-byte SHA-256 digest that identifies duplicate envelopes within a feed."""
    return unhex(sha2(to_json(array("feed", *ENVELOPE_COLUMNS)), 256))


def filter_patient_messages(messages_df: DataFrame) -> DataFrame:
    """Keep messages with non-empty tenant and patient IDs, and add `updated_at`."""
    return with_updated_at(messages_df.filter("tenantid <> '' AND patientid <> ''"))


def with_updated_at(messages_df: DataFrame) -> DataFrame:
    """Add `updated_at`, which is null if the sender's timestamp cannot be parsed."""
    return messages_df.withColumn("updated_at", parse_clock_time(col("updatedat")))


def target_table(version: str) -> Column:
    """Return a message's patient table name, such as `v4_east_bay` for the feed `east-bay`."""
    return concat(lit(f"{version}_"), translate("feed", "-", "_")).alias("target_table")
