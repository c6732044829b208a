"""Tests for course progress reporting. All schools and students are fictional."""

import json
import random
from decimal import Decimal

import numpy as np
import pytest

from opsflow.plans.courses import activity, completion, difficulty, progress
from tests.support import documents, collect_sorted_rows, table

AS_OF = "2021-03-01"
AS_OF_SECOND = 1614556800
SPLIT_SECOND = 1605549600


def make_student(school: str, **fields: object) -> dict:
    return {
        "orgId": school,
        "schoolName": school,
        "lastSignedIn": {"_seconds": "1"},
        **fields,
    }


def make_lesson(course: str, key: str, completed_at: int = 0) -> dict:
    return {
        "label": course,
        "someField": key,
        "completedAt": {"_seconds": completed_at},
    }


@pytest.fixture
def catalog(spark):
    course_days = {"A": 3, "B": 1, "C": 2}
    sequence = {
        f"courseSequence/{name}": {
            "seq": seq,
            "name": name,
            "days": days,
            "alias": name.lower(),
        }
        for seq, (name, days) in enumerate(course_days.items())
    }
    lessons = {
        f"globalWorkflows/{key}": {
            "states": {"main": {"mobileAppFlow": {"label": "A"}}}
        }
        for key in ("a1", "reports1")
    }
    return documents(spark, {**sequence, **lessons})


def test_student_status(spark):
    export = {
        "users/a": make_student("S", deactivatedAt={"_seconds": AS_OF_SECOND}),
        "users/b": make_student("S", deactivatedAt={"_seconds": AS_OF_SECOND - 1}),
        "users/c": make_student("S", deactivatedAt={"_seconds": 1}, lastSignedIn=""),
        "users/d": None,
    }
    result_df = activity.with_status(activity.students(documents(spark, export)), AS_OF)
    statuses = [
        status
        for _, status in collect_sorted_rows(result_df, "student_id", "student_status")
    ]
    assert statuses == ["Active", "Deactivated", "Not Active", "Not Active"]


def test_extract_lessons_excludes_housekeeping_and_unfinished_reports(spark):
    keys = ("laptop", "demo1", "a_demo", "reports1", "unregistered1")
    kinds = ("history", "actions")
    export = {
        f"users/s/{kind}/{key}": make_lesson("A", key) for kind in kinds for key in keys
    }
    result_df = activity.extract_lessons(documents(spark, export))
    assert collect_sorted_rows(result_df, "lesson_key", "activity_kind", "course") == [
        ("a_demo", "actions", "A"),
        ("a_demo", "history", "A"),
        ("reports1", "history", "A"),
        ("unregistered1", "actions", "A UnRegistered"),
        ("unregistered1", "history", "A UnRegistered"),
    ]


def test_retakes_are_deduplicated_except_in_split_course(spark, catalog):
    export = {
        "users/s": make_student("S"),
        "users/s/history/1": make_lesson("A", "a1"),
        "users/s/history/2": make_lesson("A", "a1"),
        "users/s/history/3": make_lesson(
            completion.SPLIT_COURSE, "x", SPLIT_SECOND - 1
        ),
        "users/s/history/4": make_lesson(completion.SPLIT_COURSE, "x", SPLIT_SECOND),
    }
    result_df = completion.compute_course_completion(
        documents(spark, export), catalog, AS_OF
    )
    assert collect_sorted_rows(
        result_df, "completed_lessons", "number_of_lessons", "course_status"
    ) == [
        (1, 1, "complete"),
        (3, None, "current_course"),
    ]


def test_current_course_has_fewest_completions(spark, catalog):
    export = {}
    for school, open_course in {
        "Mid": "b",
        "End": "C",
        "Off": "Z",
        "Test School": "B",
    }.items():
        export[f"users/{school}"] = make_student(school)
        export[f"users/{school}/history/1"] = make_lesson("A", "a1")
        export[f"users/{school}/actions/2"] = make_lesson(open_course, "next")
    assert collect_sorted_rows(
        progress.build_progress_report(documents(spark, export), catalog, AS_OF)
    ) == [
        ("End", "C", None, 1, 2),
        ("Mid", "B", "C", 2, 3),
        ("Off", "Z", None, None, None),
    ]


def test_min_count_candidates_match_all_pairs_of_school_name_variants(spark, catalog):
    rng, export = random.Random(9), {}
    for student_id in range(400):
        school = rng.randrange(40)
        name = rng.choice([None, f"{school} one", f"{school} two", f"{school} three"])
        export[f"users/{student_id}"] = make_student(
            str(school) if school else None, schoolName=name
        )
        for kind in rng.sample(["history", "actions"], rng.choice([1, 2])):
            export[f"users/{student_id}/{kind}/1"] = make_lesson(
                rng.choice(["A", "A", "B", None]), "a1"
            )
    export = documents(spark, export)

    def collect_min_counts(counts_df):
        rows = collect_sorted_rows(
            counts_df, "school_name", "course", "completers", "current_students"
        )
        return {row[:2]: row[2:] for row in reversed(rows)}

    groups = completion.course_groups(
        export, completion.active_students(export, AS_OF), catalog
    )
    all_pairs_df = completion.count_students_by_school_course(export, catalog, AS_OF)
    assert collect_min_counts(
        completion.get_min_count_candidates(groups)
    ) == collect_min_counts(all_pairs_df)


def test_digest_is_single_json_message_and_delivery_requires_http_200(spark, output):
    schema = """school_name string, course string, next_course string, courses_left int,
                 num_days_left int"""
    report_df = table(spark, schema, [('St. "Mary"', "C", None, 1, 2)])
    outbox = progress.post_digest(
        progress.format_digest_blocks(report_df, "Trial"), output, lambda *_: 202
    )
    ((payload,),) = collect_sorted_rows(outbox.messages(), "payload")
    assert json.loads(payload) == {
        "name": "CourseProgressPerOrganization",
        "text": '[Environment: Trial]\n\t[St. "Mary"]\n\t\tCurrent course  : C\n'
        "\t\tNext Course     : N/A\n\t\tNum courses left: 1\n\t\tNum days left   : 2\n",
    }
    assert collect_sorted_rows(outbox.status(), "last_status", "delivered") == [
        (202, False)
    ]


def test_digest_is_paginated_only_when_requested(spark, tmp_path, output):
    blocks_df = spark.range(250_001).selectExpr("id AS block_no", "'x' AS block_text")
    assert progress.post_digest(blocks_df, output).messages().count() == 1
    paginated_outbox = progress.post_digest(
        blocks_df, str(tmp_path / "paged"), blocks_per_message=100_000
    )
    assert paginated_outbox.messages().count() == 3


def test_lesson_effects_match_ridge_regression_solution(spark):
    rng = random.Random(4)
    num_students = 300
    num_lessons = 1200
    attempts = [
        (rng.randrange(num_students), lesson_idx, Decimal(rng.randrange(101)) / 100)
        for lesson_idx in [
            *range(num_lessons),
            *rng.choices(range(num_lessons), k=2000),
        ]
    ]
    design_matrix = np.zeros((len(attempts), num_students + num_lessons))
    for row, (student_idx, lesson_idx, _) in zip(design_matrix, attempts):
        row[[student_idx, num_students + lesson_idx]] = 1
    scores = np.array([float(score) for *_, score in attempts])
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(
        num_students + num_lessons
    )
    effects = np.linalg.solve(normal_matrix, design_matrix.T @ (scores - scores.mean()))

    rows = [
        (str(student_idx), f"{lesson_idx:04d}", score)
        for student_idx, lesson_idx, score in attempts
    ]
    invalid_rows = [("0", "0", Decimal("1.5")), ("0", "unscored", None)]
    schema = "student_id string, lesson_key string, score decimal(22,2)"
    history_df = table(spark, schema, rows + invalid_rows)
    actual = collect_sorted_rows(difficulty.estimate_lesson_difficulty(history_df))
    assert [row[2] for row in actual] == pytest.approx(
        scores.mean() + effects[num_students:], abs=1e-9
    )
    with pytest.raises(ArithmeticError, match="converged"):
        difficulty.estimate_lesson_difficulty(history_df, max_steps=1)
