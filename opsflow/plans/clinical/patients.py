"""Patient-level tables: the patient master, new patient referrals and address history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
)

from opsflow.functions import hl7
from opsflow.functions.times import SECONDS_PER_DAY
from opsflow.operators.columns import with_computed_once
from opsflow.operators.keyed import first_per_key, last_per_key
from opsflow.plans.clinical.backlog import known_patients
from opsflow.plans.clinical.messages import (
    PATIENT_KEYS,
    RECENCY_ORDER,
    STATE,
    filter_patient_messages,
    filter_by_states,
)
from opsflow.sinks.store import Store
from opsflow.storage import materialize

NAME_FIELDS = {"last_name": "PID-5.1", "first_name": "PID-5.2"}
ADDRESS_FIELDS = {
    "street": "PID-11.1",
    "city": "PID-11.3",
    "state": STATE,
    "postal_code": "PID-11.5",
}

RECORD_SCHEMA = """tenantid string, patientid string, object_key string, id string, dob string,
                   updated_at timestamp, last_name string, first_name string, city string,
                   state string"""


def extract_patient_records(messages: DataFrame) -> DataFrame:
    """Extract a patient record from each message that identifies a patient."""
    patient_columns = hl7.values(
        **NAME_FIELDS, city=ADDRESS_FIELDS["city"], state=STATE
    )
    return filter_patient_messages(messages).select(
        *PATIENT_KEYS, "object_key", "id", "dob", "updated_at", *patient_columns
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each patient's latest record in full. Late-arriving older records are ignored."""
    return last_per_key(records, PATIENT_KEYS, RECENCY_ORDER)


class PatientMaster:
    """Persisted table of the latest record for each patient."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path)

    def read(self) -> DataFrame:
        """Read the current master table, which is empty before the first merge."""
        return self._store.read_latest("master", RECORD_SCHEMA)

    def merge(self, messages: DataFrame) -> DataFrame:
        """Upsert the messages into the stored master and return it with an `outcome` per patient.

        The outcome is 'inserted', 'updated', 'stale' if none of the patient's messages was newer
        than the stored record, or 'untouched' if the patient had no messages.
        """
        existing = self.read().withColumn("stored", lit(True))
        records = existing.unionByName(
            extract_patient_records(messages).withColumn("stored", lit(False))
        )
        record = struct(records.drop(*PATIENT_KEYS).columns)
        merged = records.groupBy(*PATIENT_KEYS).agg(
            max_by(record, struct(*RECENCY_ORDER, "stored")).alias("winner"),
            bool_or("stored").alias("known"),
            bool_and("stored").alias("quiet"),
        )
        outcome = expr(
            """CASE WHEN NOT known THEN 'inserted' WHEN quiet THEN 'untouched'
                    WHEN winner.stored THEN 'stale' ELSE 'updated' END AS outcome"""
        )
        master = merged.select(*PATIENT_KEYS, "winner.*", outcome).drop("stored")
        with self._store.commit() as commit:
            return commit.write("master", master)


def find_new_referrals(messages: DataFrame, backlog_dump: DataFrame) -> DataFrame:
    """Return the first-seen record of each patient in a served state who is not in the backlog."""
    patient_columns = hl7.values(
        **NAME_FIELDS, phone="PID-13.1", state=STATE, facility="PV1-3.4"
    )
    records = filter_by_states(filter_patient_messages(messages)).select(
        *PATIENT_KEYS,
        col("landed_at").alias("first_seen"),
        "object_key",
        "feed",
        *patient_columns,
    )
    earliest = first_per_key(records, PATIENT_KEYS, ["first_seen", "object_key"]).drop(
        "object_key"
    )
    return earliest.join(known_patients(backlog_dump), PATIENT_KEYS, "left_anti")


def build_address_history(messages: DataFrame) -> DataFrame:
    """Build each patient's SCD Type 2 address history, with no gaps or overlaps between versions.

    Changes are detected within each day, then reconciled across days using a one-row summary
    per day. A patient has at most one address per second, which bounds every window partition.
    """
    changes = materialize(
        _detect_daily_address_changes(_extract_address_updates(messages)), "moves"
    )
    periods = changes.join(_resolve_day_boundaries(changes), [*PATIENT_KEYS, "day"])
    return periods.filter("move_no > carried_over").selectExpr(
        *PATIENT_KEYS,
        "int(versions_before + move_no - carried_over) AS version_no",
        "address.*",
        "updated_at AS valid_from",
        "coalesce(next_move, later_move) AS valid_to",
    )


def _extract_address_updates(messages: DataFrame) -> DataFrame:
    timestamped = filter_patient_messages(messages).dropna(subset="updated_at")
    parsed = with_computed_once(
        timestamped, "address", struct(*hl7.values(**ADDRESS_FIELDS))
    )
    has_address = coalesce(
        *(f"address.{field}" for field in ADDRESS_FIELDS)
    ).isNotNull()
    updates = parsed.filter(has_address).select(
        *PATIENT_KEYS, "updated_at", "object_key", "address"
    )
    return last_per_key(updates, [*PATIENT_KEYS, "updated_at"], ["object_key"]).drop(
        "object_key"
    )


def _detect_daily_address_changes(addresses: DataFrame) -> DataFrame:
    """Return each patient's first address of each day and every later change that day."""
    day_window = Window.partitionBy(*PATIENT_KEYS, "day").orderBy("updated_at")
    return (
        addresses.withColumn("day", floor(unix_seconds("updated_at") / SECONDS_PER_DAY))
        .withColumn("before", lag("address").over(day_window))
        .filter("address IS DISTINCT FROM before")
        .drop("before")
        .withColumn("move_no", row_number().over(day_window))
        .withColumn("next_move", lead("updated_at").over(day_window))
    )


def _resolve_day_boundaries(changes: DataFrame) -> DataFrame:
    """Compute, per patient and day, the prior version count and the next change on a later day.

    `carried_over` is 1 when the day's first address is unchanged from the previous address.
    """
    patient_window = Window.partitionBy(*PATIENT_KEYS).orderBy("day")
    preceding_days = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    following_days = preceding_days.orderBy(desc("day"))
    daily_summary = changes.groupBy(*PATIENT_KEYS, "day").agg(
        min_by("address", "move_no").alias("opening"),
        max_by("address", "move_no").alias("closing"),
        count("*").alias("moves"),
        F.min("updated_at").alias("first_move"),
        F.min("next_move").alias("second_move"),
    )
    carried_over = (
        col("opening").eqNullSafe(lag("closing").over(patient_window)).cast("int")
    )
    change_count = expr("moves - carried_over")
    first_change_at = expr("if(carried_over = 1, second_move, first_move)")
    return daily_summary.withColumn("carried_over", carried_over).select(
        *PATIENT_KEYS,
        "day",
        "carried_over",
        coalesce(F.sum(change_count).over(preceding_days), lit(0)).alias(
            "versions_before"
        ),
        last(first_change_at, ignorenulls=True)
        .over(following_days)
        .alias("later_move"),
    )
