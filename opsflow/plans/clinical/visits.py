"""Hospital visits, aggregated from their admit, transfer, update and discharge messages."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from opsflow.functions import hl7
from opsflow.functions.times import (
    parse_date_argument,
    truncate_to_day,
    elapsed,
    parse_compact_time,
    parse_date,
)
from opsflow.operators.ordering import with_previous_non_null
from opsflow.plans.clinical.messages import PATIENT_KEYS, RECENCY_ORDER, with_updated_at

VISIT_KEYS = ["tenantid", "visitnumber"]
INPATIENT = "I"
READMISSION_WINDOW = dt.timedelta(days=30)


def build_episodes(messages: DataFrame) -> DataFrame:
    """Aggregate messages into one row per visit, taking the latest non-null value of each field."""
    visit_columns = {
        "patientid": col("patientid"),
        "patient_class": hl7.value("PV1-2.1"),
        "facility": hl7.value("PV1-3.4"),
        "admission_type": hl7.value("PV1-4.1"),
        "service": hl7.value("PV1-10.1"),
        "birth_date": parse_date(col("dob")),
        "admitted_at": parse_compact_time(hl7.value("PV1-44.1")),
        "discharged_at": parse_compact_time(hl7.value("PV1-45.1")),
    }
    visit_messages = with_updated_at(
        messages.filter("tenantid <> '' AND visitnumber <> ''")
    )
    parsed = visit_messages.withColumns(
        {**visit_columns, "recency": struct(*RECENCY_ORDER)}
    )
    latest_values = (
        expr(f"max_by({name}, recency) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in visit_columns
    )
    stay_minutes = elapsed(col("admitted_at"), col("discharged_at"), unit_seconds=60)
    return (
        parsed.groupBy(*VISIT_KEYS)
        .agg(*latest_values)
        .withColumn("stay_minutes", when(stay_minutes >= 0, stay_minutes))
    )


def get_inpatient_stays(messages: DataFrame) -> DataFrame:
    """Return the inpatient visits that have an admission time."""
    is_inpatient_stay = (col("patient_class") == INPATIENT) & isnotnull("admitted_at")
    return build_episodes(messages).filter(is_inpatient_stay)


def find_readmissions(
    stays: DataFrame, max_gap: dt.timedelta = READMISSION_WINDOW
) -> DataFrame:
    """For each completed stay, find the patient's next admission within `max_gap` of discharge.

    To avoid a self-join, each patient's admissions and discharges are sorted by descending time,
    and each discharge takes the nearest preceding admission in that order.
    """
    unpivoted = stays.filter("patientid <> ''").selectExpr(
        *VISIT_KEYS,
        "patientid",
        """stack(2, admitted_at, struct(admitted_at, visitnumber),
                    if(stay_minutes IS NULL, NULL, discharged_at), NULL) AS (moment, admission)""",
    )
    events = unpivoted.dropna(subset="moment")
    sort_order = [desc("moment"), isnotnull("admission"), desc("visitnumber")]
    with_next_admission = with_previous_non_null(
        events, PATIENT_KEYS, sort_order, "admission", "next"
    )
    discharged_at = col("moment")
    admitted_at = col("next.admitted_at")
    is_readmission = elapsed(discharged_at, admitted_at) <= max_gap.total_seconds()
    return with_next_admission.filter(isnull("admission")).select(
        *VISIT_KEYS,
        "patientid",
        discharged_at.alias("discharged_at"),
        when(is_readmission, col("next.visitnumber")).alias("next_visitnumber"),
        when(
            is_readmission, elapsed(discharged_at, admitted_at, unit_seconds=60)
        ).alias("gap_minutes"),
    )


def compute_midnight_census(
    stays: DataFrame, start_date: dt.date | str, end_date: dt.date | str
) -> DataFrame:
    """Count each facility's inpatients at the start of each day, and those never discharged."""
    date_bounds = {
        "first_night": greatest(
            _day_before("admitted_at") + 1, lit(parse_date_argument(start_date))
        ),
        "last_night": least(
            _day_before("discharged_at"), lit(parse_date_argument(end_date))
        ),
    }
    interval_counts = (
        stays.dropna(subset="facility")
        .withColumns(date_bounds)
        .filter("first_night <= last_night")
        .groupBy("tenantid", "facility", *date_bounds)
        .agg(count("*").alias("stays"), count_if(isnull("discharged_at")).alias("open"))
    )
    return (
        interval_counts.withColumn(
            "night", expr("explode(sequence(0, datediff(last_night, first_night)))")
        )
        .groupBy(
            "tenantid",
            "facility",
            date_add("first_night", "night").alias("census_date"),
        )
        .agg(F.sum("stays").alias("inpatients"), F.sum("open").alias("open_stays"))
    )


def _day_before(timestamp_column: str) -> Column:
    """Return the latest date that starts strictly before the timestamp."""
    return truncate_to_day(timestamp_micros(unix_micros(timestamp_column) - 1))
