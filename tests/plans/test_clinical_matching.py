"""Tests for matching patients without shared identifiers. All patient data is synthetic."""

import datetime as dt
import itertools
import random
import re
from collections import Counter

import pytest

from opsflow.plans.clinical import matching
from opsflow.sinks.store import Store
from opsflow.sources.tables import read_table
from tests.builders import make_message, make_segment
from tests.support import (
    make_input_table,
    explain_plan,
    collect_sorted_rows,
    settings,
    table,
)

RECORD_SCHEMA = "patient int, person int, last_name string, first_name string, birth string, home string"


def make_messages_df(spark, rows):
    return make_input_table(spark, "adt_messages", rows)


def random_demographics(rng: random.Random) -> tuple:
    """Draw names, birth date and address from few values so that near-duplicates are common."""
    last, first = ("".join(rng.choices("BDKL", k=rng.choice([3, 4]))) for _ in range(2))
    dob = f"19{rng.randint(70, 85)}010{rng.randint(1, 6)}"
    demographics = (last, first, dob, rng.choice("UVWXYZ"))
    return tuple(field if rng.random() < 0.95 else None for field in demographics)


def is_within_one_typo(left: str, right: str) -> bool:
    def get_deletion_variants(text: str) -> set[str]:
        return {text, *(text[:index] + text[index + 1 :] for index in range(len(text)))}

    return bool(get_deletion_variants(left) & get_deletion_variants(right))


def get_matching_rules(left: tuple, right: tuple) -> set[str]:
    """Compare two records directly and return the matching rules they satisfy."""
    field_pairs = list(zip(left, right))
    same_last, same_first, same_dob, same_address = (
        a is not None and a == b for a, b in field_pairs
    )
    fuzzy_matches = [bool(a and b) and is_within_one_typo(a, b) for a, b in field_pairs]
    same_initial = all(field_pairs[1]) and left[1][0] == right[1][0]
    # Each letter used has a distinct phonetic code, so encoding only collapses repeated letters.
    phonetic_keys = [
        [a and [key for key, _ in itertools.groupby(a)] for a in pair]
        for pair in field_pairs[:2]
    ]
    rule_results = {
        "same_name_and_birth": same_last and same_first and same_dob,
        "same_name_birth_and_home": same_last
        and same_first
        and same_dob
        and same_address,
        "swapped_names": all(left[:2])
        and left[:2] in (right[:2], right[1::-1])
        and same_dob,
        "names_sound_alike": all(a and a == b for a, b in phonetic_keys) and same_dob,
        "mistyped_last_name": fuzzy_matches[0] and same_first and same_dob,
        "mistyped_first_name": same_last and fuzzy_matches[1] and same_dob,
        "mistyped_birth": same_last and same_first and fuzzy_matches[2],
        "other_last_name": same_first and same_dob and same_address,
        "other_first_name": same_last and same_dob and same_address,
        "other_birth": same_last and same_first and same_address,
        "mistyped_first_name_other_last_name": fuzzy_matches[1]
        and same_dob
        and same_address,
        "mistyped_first_name_other_birth": fuzzy_matches[1]
        and same_last
        and same_address,
        "mistyped_last_name_other_birth": fuzzy_matches[0]
        and same_first
        and same_address,
        "mistyped_last_name_same_initial": fuzzy_matches[0]
        and same_initial
        and same_dob,
    }
    return {rule for rule, is_match in rule_results.items() if is_match}


def test_patient_clusters_match_brute_force_pairwise_comparison(spark, output):
    rng = random.Random(5)
    records = [random_demographics(rng) for _ in range(500)]
    records += [records[0]] * 3 + [
        (first, last, *rest) for last, first, *rest in records[1:9]
    ]
    rows = []
    for index, (last, first, dob, address) in enumerate(records):
        fields = {
            5: f"{last or ''}^{first or ''}",
            7: dob or "",
            11: f"{address or ''}^^^^1",
        }
        rows.append(
            make_message(patientid=f"{index:03d}", pid=make_segment("PID", fields))
        )
    matches_df = matching.match_patients(
        make_messages_df(spark, rows), output, threshold=0
    )
    learned_patterns = collect_sorted_rows(
        Store(spark, output).read_latest("model"), *matching.MATCH_PATTERN_COLUMNS
    )
    assert len(learned_patterns) >= 8 and {
        size_bucket for _, size_bucket in learned_patterns
    } == {0}

    labels = list(range(len(records)))
    for left, right in itertools.combinations(range(len(records)), 2):
        if (
            get_matching_rules(records[left], records[right])
            & dict(learned_patterns).keys()
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    expected = [
        (f"{patient:03d}", f"{match:03d}")
        for patient, match in enumerate(labels)
        if patient != match
    ]
    assert 50 < len(expected) < 450
    assert collect_sorted_rows(matches_df, "patientid", "match_patientid") == expected


def test_pair_counts_match_brute_force_enumeration(spark):
    rng = random.Random(8)
    records = [
        (
            patient,
            rng.randrange(6),
            rng.choice(["BDK", "LMB", None]),
            "KLM",
            "19700101",
            address,
        )
        for patient, address in enumerate("X" * 150 + "Y" * 12 + "Z" * 5)
    ]
    expected = Counter(
        left[1] == right[1]
        for left, right in itertools.combinations(records, 2)
        if left[2] != right[2] and left[-1] == right[-1]
    )
    counts_df = matching.count_pairs_by_pattern(
        matching.build_candidate_groups(table(spark, RECORD_SCHEMA, records))
    )
    totals_df = counts_df.filter("rule = 'other_last_name'").selectExpr(
        "sum(pairs)", "sum(confirmed)"
    )
    assert collect_sorted_rows(totals_df) == [(expected.total(), expected[True])]


def test_fuzzy_matching_finds_held_out_duplicates(spark, output):
    rng, rows = random.Random(2), []

    def random_name() -> str:
        return "".join(
            rng.choice("BDFGKLMNRST") + rng.choice("AEIOU") for _ in range(4)
        )

    common_names = [(random_name(), random_name()) for _ in range(60)]
    for person in range(400):
        last, first = rng.choice(common_names)
        dob = f"{dt.date(1930, 1, 1) + dt.timedelta(days=rng.randrange(30_000)):%Y%m%d}"
        name_variant = rng.choice(
            [f"{first}^{last}", f"{last}H^{first}E", f"{last.lower()}^{first}"]
        )
        # Every fourth person's records share no identifier, so the model cannot learn from them.
        ids = f"{person}^^^X" if person % 4 else ""
        for tenant, name in (("t1", f"{last}^{first}"), ("t2", name_variant)):
            pid_segment = make_segment("PID", {3: ids, 5: name, 7: dob})
            rows.append(
                make_message(tenantid=tenant, patientid=str(person), pid=pid_segment)
            )
    placeholder_pid = make_segment("PID", {5: "DOE^UNKNOWN", 7: "19000101"})
    rows += [
        make_message(patientid=f"unknown {index}", pid=placeholder_pid)
        for index in range(300)
    ]

    matches_df = matching.match_patients(make_messages_df(spark, rows), output)
    new_matches = collect_sorted_rows(
        matches_df.filter("NOT already_linked"), "patientid", "match_patientid"
    )
    true_positives = sum(patient == match for patient, match in new_matches)
    assert true_positives >= 95 and true_positives / len(new_matches) >= 0.9


def test_precision_and_recall_on_held_out_exchange_ids(spark, data_dir, output):
    registrations_df = read_table(spark, data_dir, "patient_registrations")
    matches_df = matching.match_registrations(registrations_df, output)
    match_by_id = dict(
        collect_sorted_rows(matches_df, "registration_id", "match_registration_id")
    )
    labeled_df = registrations_df.selectExpr(
        "registration_id", "trim(exchange_id) AS card"
    )
    labeled_df = labeled_df.filter(f"card NOT IN ('', '{matching.PLACEHOLDER_CARD}')")
    held_out_filter = f"pmod(xxhash64(card), 100) < {matching.HELD_OUT_PERCENT}"
    confusion = Counter(
        (
            left_card == right_card,
            match_by_id.get(left_id, left_id) == match_by_id.get(right_id, right_id),
        )
        for (left_id, left_card), (right_id, right_card) in itertools.product(
            collect_sorted_rows(labeled_df.filter(held_out_filter)),
            collect_sorted_rows(labeled_df),
        )
        if left_id != right_id
    )
    tp = confusion[True, True]
    precision = tp / (tp + confusion[False, True])
    recall = tp / (tp + confusion[True, False])
    assert tp > 100 and precision > 0.93 and recall > 0.8
    stored_metrics = Store(spark, output).read_latest("evaluation").first()
    assert (stored_metrics.precision, stored_metrics.recall) == pytest.approx(
        (precision, recall)
    )


def test_unseen_pattern_backs_off_to_smaller_groups_of_same_rule(spark):
    schema = "rule string, crowd int, pairs double, confirmed double"
    patterns_df = table(spark, "rule string, crowd int", [("a", 0), ("a", 2), ("b", 0)])
    model_df = matching.estimate_match_probabilities(
        table(spark, schema, [("a", 0, 8.0, 8.0)]), patterns_df
    )
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            model_df, *matching.MATCH_PATTERN_COLUMNS, "learnt", "probability"
        )
    ]
    assert actual == [(True, 0.8), (False, pytest.approx(0.008)), (False, 0)]


def assert_keys_not_broadcast(plans: list[str]) -> None:
    blocking_key_plans = [plan for plan in plans if "Generate stack(" in plan]
    assert blocking_key_plans and not any(
        "BroadcastExchange" in plan for plan in blocking_key_plans
    )


def test_patient_blocking_keys_are_not_broadcast(spark, output, written_plans):
    pid_segment = make_segment("PID", {3: "7^^^X", 5: "BDK^KLM", 7: "19700101"})
    rows = [make_message(patientid=patient, pid=pid_segment) for patient in "ab"]
    matches_df = matching.match_patients(
        make_messages_df(spark, rows), output, threshold=0
    )
    assert collect_sorted_rows(matches_df, "patientid", "match_patientid") == [
        ("b", "a")
    ]
    assert_keys_not_broadcast(written_plans)


def test_registration_blocking_keys_are_not_broadcast(spark, output, written_plans):
    rows = [
        {
            "registration_id": index,
            "last_name": name,
            "first_name": "KLM",
            "dob": "1970-01-01",
        }
        for index, name in enumerate(["BDKL", "BDK"])
    ]
    registrations_df = make_input_table(spark, "patient_registrations", rows)
    matches_df = matching.match_registrations(registrations_df, output, threshold=0)
    assert collect_sorted_rows(
        matches_df, "registration_id", "match_registration_id"
    ) == [(1, 0)]
    assert_keys_not_broadcast(written_plans)


def test_matched_patients_are_not_broadcast(spark, output, written_plans):
    rows = [
        (0, 1, "BDKL", "KLM", "19700101", "X"),
        (1, 1, "BDK", "KLM", "19700101", "X"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        matches_df = matching.match_records(
            table(spark, RECORD_SCHEMA, rows), output, threshold=0
        )
    assert collect_sorted_rows(matches_df, "patient", "match") == [(1, 0)]
    broadcast_join_keys = set(
        re.findall(r"BroadcastHashJoin \[(\w+)", "".join(written_plans))
    )
    # Only the model and the graph labels are broadcast, the latter after a count shows the graph is small.
    assert broadcast_join_keys == {"rule", "source", "target"}


def test_typo_blocking_keys_are_not_all_shuffled(spark):
    candidates_df = matching.build_candidate_groups(
        table(spark, RECORD_SCHEMA, [(0, 1, "BDK", "KLM", "19700101", "X")])
    )
    plan_nodes = re.findall(
        r"Exchange|Window|Generate explode", explain_plan(candidates_df)
    )
    assert plan_nodes.count("Generate explode") == 1
    assert plan_nodes[plan_nodes.index("Generate explode") - 1] == "Window"


def test_group_size_counts_exact_and_near_duplicates(spark, many_partitions):
    names = ["BDKL"] * 6 + ["BDKM"] * 3 + ["BDK", "LMBB", "LMB", "MMMM", "MMMM", None]
    rows = [
        (patient, None, name, "KLM", "19700101", None)
        for patient, name in enumerate(names)
    ]
    candidates_df = matching.build_candidate_groups(table(spark, RECORD_SCHEMA, rows))
    actual = collect_sorted_rows(
        candidates_df.filter("rule = 'mistyped_last_name'"), "patient", "crowd"
    )
    assert actual == [(patient, int(patient < 10)) for patient in range(12)]
