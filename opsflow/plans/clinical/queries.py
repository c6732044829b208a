"""Clinical jobs that run on the message, backlog and dictionary tables in a data directory."""

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsflow.functions.times import start_of_day
from opsflow.plans.clinical import (
    identity,
    long_stay,
    matching,
    monitoring,
    patients,
    samples,
    visits,
)
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder

# Rows with a landing or admission time before this cutoff are historical; the rest are new.
HISTORY_END = dt.date(2023, 10, 1)
CENSUS_DAYS = (dt.date(2023, 8, 1), dt.date(2023, 10, 31))
SAMPLE_SEED = 1
RULE_FILES = [
    Path(__file__).with_name("rules") / name
    for name in ("segments.txt", "ignored.txt", "renames.txt")
]


def patient_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a patient master from the historical messages, then upsert the new ones into it."""
    messages = _read_messages(spark, data_dir)
    is_historical = col("landed_at") < start_of_day(HISTORY_END)
    master = patients.PatientMaster(spark, scratch_folder(spark, "master"))
    master.merge(messages.filter(is_historical))
    return master.merge(messages.filter(~is_historical)).drop("id", "dob", "city")


def new_patient_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients in the served states who appear in the live feeds but not in the backlog."""
    backlog_dump = read_table(spark, data_dir, "adt_backlog")
    return patients.find_new_referrals(_read_messages(spark, data_dir), backlog_dump)


def patient_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's address history with validity periods (SCD Type 2)."""
    return patients.build_address_history(_read_messages(spark, data_dir))


def visit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital visit, with its length of stay."""
    return visits.build_episodes(_read_messages(spark, data_dir))


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next admission within 30 days of each completed inpatient stay."""
    return visits.find_readmissions(_read_inpatient_stays(spark, data_dir))


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inpatients present at midnight in each facility."""
    return visits.compute_midnight_census(
        _read_inpatient_stays(spark, data_dir), *CENSUS_DAYS
    )


def long_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical admissions and predict the long-stay probability of each new one."""
    model_path = scratch_folder(spark, "long-stay-model")
    return long_stay.predict_long_stays(
        _read_inpatient_stays(spark, data_dir), HISTORY_END, model_path
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient records that are transitively linked by shared identifiers."""
    return identity.build_identity_clusters(_read_messages(spark, data_dir))


def patient_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match patients on name, birth date and address only, using a trained, persisted model."""
    return matching.match_patients(
        _read_messages(spark, data_dir), scratch_folder(spark, "match-model")
    )


def registration_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link front-desk registrations of the same person, using a model trained on health cards."""
    registrations = read_table(spark, data_dir, "patient_registrations")
    return matching.match_registrations(
        registrations, scratch_folder(spark, "match-model")
    )


def distinct_patients_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per feed and month, with totals."""
    return monitoring.estimate_distinct_patients(_read_messages(spark, data_dir))


def feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantiles and maximum of each feed's delivery lag."""
    return monitoring.compute_lag_quantiles(_read_messages(spark, data_dir))


def sample_message_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return synthetic envelopes, matching the message count of each real feed."""
    counts = _read_messages(spark, data_dir).groupBy("feed").count()
    return samples.write_samples(counts, SAMPLE_SEED, scratch_folder(spark, "samples"))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adt_messages")


def _read_hl7_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hl7_dictionary")


def _read_inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.get_inpatient_stays(_read_messages(spark, data_dir))
