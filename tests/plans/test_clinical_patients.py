"""Tests for the patient and visit pipelines and their models. All messages are synthetic."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from statistics import fmean

import pytest

from opsflow.plans.clinical import (
    identity,
    long_stay,
    monitoring,
    patients,
    queries,
    sql,
    visits,
)
from tests.builders import make_message, pid, make_segment
from tests.support import (
    make_input_table,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    naive_datetime,
)


def make_messages_df(spark, rows):
    return make_input_table(spark, "adt_messages", rows)


def make_visit_message(
    visit_number: str, admitted_at: str, discharged_at: str = "", **columns: object
) -> dict:
    pv1 = make_segment(
        "PV1", {2: "I", 3: "^^^MAIN", 44: admitted_at, 45: discharged_at}
    )
    return make_message(visitnumber=visit_number, pv1=pv1, **columns)


def test_late_arriving_stale_message_does_not_overwrite_master(spark, output):
    def make_updates_df(**hour_by_patient):
        rows = [
            make_message(
                patientid=patient,
                updatedat=f"2023-09-01 {hour}:00",
                pid=pid(name=f"AT{hour}"),
            )
            for patient, hour in hour_by_patient.items()
        ]
        return make_messages_df(spark, rows)

    master = patients.PatientMaster(spark, output)
    master.merge(make_updates_df(a=12, b=12, c=12, d=12))
    changes_df = make_updates_df(a=13, b=11, c=99, e=10)
    assert collect_sorted_rows(
        master.merge(changes_df), "patientid", "last_name", "outcome"
    ) == [
        ("a", "AT13", "updated"),
        ("b", "AT12", "stale"),
        ("c", "AT12", "stale"),
        ("d", "AT12", "untouched"),
        ("e", "AT10", "inserted"),
    ]
    merged_once = collect_sorted_rows(master.read())
    master.merge(changes_df)
    assert collect_sorted_rows(master.read()) == merged_once


def test_address_validity_periods_span_multiple_days(spark):
    rng, rows, expected = random.Random(11), [], []
    for patient, move_probability in (("a", 0.5), ("b", 0.05)):
        updated_at, city, timeline = naive_datetime("2023-01-01"), "X", []
        for _ in range(150):
            updated_at += dt.timedelta(hours=rng.choice([3, 3, 7, 70]))
            city = rng.choice("XYZ") if rng.random() < move_probability else city
            timeline.append((city, updated_at))
            for reported_city in ("OUTVOTED", city, ""):
                pid_segment = pid(address=f"^^{reported_city}")
                rows.append(
                    make_message(
                        patientid=patient, updatedat=str(updated_at), pid=pid_segment
                    )
                )
        runs = [
            next(run)
            for _, run in itertools.groupby(timeline, key=lambda entry: entry[0])
        ]
        ends = [start for _, start in runs[1:]] + [None]
        expected += [
            (patient, version, *run, end)
            for version, (run, end) in enumerate(zip(runs, ends), 1)
        ]
    rng.shuffle(rows)
    history_df = patients.build_address_history(make_messages_df(spark, rows))
    assert (
        collect_sorted_rows(
            history_df, "patientid", "version_no", "city", "valid_from", "valid_to"
        )
        == expected
    )


def test_episode_uses_latest_valid_value_of_each_field(spark):
    rows = [
        make_visit_message(
            "v", "202309010800", "202309020000", updatedat="2023-09-02 00:00"
        ),
        make_visit_message(
            "v", "202309019999", "20230903080059", updatedat="2023-09-03 08:00"
        ),
        make_visit_message("v", "202301010000", "202301020000", updatedat="unreadable"),
    ]
    episodes_df = visits.build_episodes(make_messages_df(spark, rows))
    assert collect_sorted_rows(episodes_df, "admitted_at", "stay_minutes") == [
        (naive_datetime("2023-09-01 08:00"), 2880)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_readmission_is_strictly_after_discharge_and_within_thirty_days(spark):
    rows = [
        make_visit_message("a", "202301010000", "202301020000"),
        make_visit_message("b", "202301020000", "202301020000"),
        make_visit_message("d", "202302010000", "202302020000"),
        make_visit_message("c", "202302010000"),
        make_visit_message("e", "20230304000001"),
        make_visit_message("f", "202302030000", patientid="someone else"),
    ]
    readmissions_df = visits.find_readmissions(
        visits.get_inpatient_stays(make_messages_df(spark, rows))
    )
    assert collect_sorted_rows(
        readmissions_df, "visitnumber", "next_visitnumber", "gap_minutes"
    ) == [
        ("a", "c", 43200),
        ("b", "c", 43200),
        ("d", None, None),
    ]


def test_census_includes_midnight_admission_and_excludes_midnight_discharge(spark):
    rows = [
        make_visit_message("a", "202309010000", "202309030000"),
        make_visit_message("b", "202309010001"),
    ]
    stays_df = visits.get_inpatient_stays(make_messages_df(spark, rows))
    census_df = visits.compute_midnight_census(stays_df, "2023-08-31", "2023-09-03")
    counts = collect_sorted_rows(
        census_df.selectExpr("day(census_date)", "inpatients", "open_stays")
    )
    assert counts == [(1, 1, 0), (2, 2, 1), (3, 1, 1)]


def test_identity_clusters_link_transitively_and_ignore_placeholder_ids(spark):
    placeholder_id = "999999999^^^Z"
    ids_by_patient = {
        "a": "1^^^X",
        "b": "1^^^X~2^^^Y",
        "c": f"2^^^Y~{placeholder_id}",
        "d": f"1^^^Y~{placeholder_id}",
    }
    rows = [
        make_message(patientid=patient, pid=pid(ids=ids))
        for patient, ids in ids_by_patient.items()
    ]
    clusters_df = identity.build_identity_clusters(make_messages_df(spark, rows))
    actual = collect_sorted_rows(
        clusters_df, "patientid", "cluster_patientid", "cluster_size"
    )
    assert actual == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_long_stay_brier_score_is_no_worse_than_service_base_rate(spark):
    data_dir = sample_dir("sf0.1")
    completed_stays = run_sql(
        f"""SELECT tenantid, visitnumber, service, stay_minutes > 4320,
                   admitted_at < TIMESTAMP '2023-10-01'
            FROM ({sql.VISIT_EPISODES}) WHERE patient_class = 'I' AND stay_minutes IS NOT NULL""",
        data_dir,
    )
    labels_by_service = defaultdict(list)
    service_by_visit = {}
    for tenant, visit, service, is_long_stay, is_training in collect_sorted_rows(
        completed_stays
    ):
        service_by_visit[tenant, visit] = service
        for group in {service, None} if is_training else ():
            labels_by_service[group].append(is_long_stay)
    predictions = collect_sorted_rows(
        queries.long_stay_model(spark, data_dir).dropna(subset="long_stay")
    )
    base_rates = [
        fmean(labels_by_service[service_by_visit[row[:2]]] or labels_by_service[None])
        for row in predictions
    ]
    baseline_brier = fmean(
        (rate - row[2]) ** 2 for rate, row in zip(base_rates, predictions)
    )
    assert len(predictions) > 200
    assert (
        fmean(
            (probability - is_long_stay) ** 2
            for *_, is_long_stay, probability in predictions
        )
        <= baseline_brier
    )


@pytest.mark.parametrize(
    "history", [[], [make_visit_message("old", "202301010000", "202301020000")]]
)
def test_long_stay_predictions_with_little_or_no_history(spark, output, history):
    stays_df = visits.get_inpatient_stays(
        make_messages_df(spark, [*history, make_visit_message("new", "202310020000")])
    )
    predictions_df = long_stay.predict_long_stays(stays_df, "2023-10-01", output)
    ((_, visit, is_long_stay, probability),) = collect_sorted_rows(predictions_df)
    assert (visit, is_long_stay) == ("new", None)
    assert probability == 0.5 if not history else 0 <= probability < 0.5


def test_distinct_patient_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        f"""SELECT feed, date_trunc('month', {sql.LANDED_AT})::DATE AS month_start, count(*),
                   count(DISTINCT (tenantid, patientid))
            FROM adt_messages WHERE {sql.HAS_PATIENT} GROUP BY CUBE (feed, month_start)""",
        data_dir,
    )
    estimates_df = queries.distinct_patients_estimate(spark, data_dir)
    for actual, expected in zip(
        collect_sorted_rows(estimates_df),
        collect_sorted_rows(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    messages_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "'f' AS feed",
        "timestamp_seconds(0) AS landed_at",
        "'t' AS tenantid",
        "string(id) AS patientid",
        "'' AS updatedat",
    )
    baseline = collect_sorted_rows(
        monitoring.estimate_distinct_patients(messages_df), "patients_estimate"
    )
    actual_df = monitoring.estimate_distinct_patients(
        messages_df.union(messages_df).repartition(5)
    )
    assert collect_sorted_rows(actual_df, "patients_estimate") == baseline
    assert baseline[0][0] == pytest.approx(100_000, rel=0.03)


def test_lag_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    lag_expr = f"floor(epoch({sql.LANDED_AT} - {sql.parse_timestamp('createdat')}))"
    lags_sql = f"""SELECT feed, list_sort(list({lag_expr})) FROM adt_messages
                   WHERE {lag_expr} IS NOT NULL GROUP BY feed"""
    lags_by_feed = dict(collect_sorted_rows(run_sql(lags_sql, data_dir)))
    for feed, count, *quantiles, max_lag in collect_sorted_rows(
        queries.feed_lag_quantiles(spark, data_dir)
    ):
        lags = lags_by_feed.pop(feed)
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count)
            assert estimate in lags[min_rank - 1 : max_rank]
    assert not lags_by_feed
