"""Parse typed student and lesson records from the raw JSON in a document export."""

import datetime as dt
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, when

from opsflow.functions.numbers import rounded_ratio
from opsflow.functions.times import (
    parse_date_argument,
    from_epoch_seconds,
    start_of_day,
    to_local_time,
)
from opsflow.operators.filters import drop_patterns
from opsflow.operators.json_members import integer_member, texts
from opsflow.sources.documents import NAME, collection
from opsflow.sources.reports import run_stored_report

LOCAL_ZONE = "America/Los_Angeles"
SCORE = "decimal(22,2)"
ACTIVE = "Active"
FINISHED, OPEN = "history", "actions"

# Key prefixes and substrings that identify non-lesson workflows. One additional substring is
# excluded only from open actions and the catalog.
NON_LESSON_PREFIXES = (".supervisor", "demo")
NON_LESSON_WORDS = (
    """Feedback classCheckIn studentTeacherAgreement onboarding top high kudos follow
                      passcode Covid never""".split()
)
NON_LESSON_WORD_WHEN_OPEN = "reports"

# Optional output columns, mapped to their source JSON fields.
STUDENT_DETAILS = {
    "student_name": "fullName",
    "school_id": "orgId",
    "school_name": "schoolName",
    "job_title": "jobTitle",
    "location": "location",
    "supervisor": "supervisor",
}
LESSON_TIMES = {
    "time_available": "availableAt",
    "time_started": "startedAt",
    "time_completed": "completedAt",
}
SCHOOL_KEYS = ["school_id", "school_name"]

_QUIZ = "collectedData.context.QUIZ_RESULTS"


def students(
    documents_df: DataFrame, detail_columns: Sequence[str] = tuple(STUDENT_DETAILS)
) -> DataFrame:
    """Return all users with the requested details and last sign-in and deactivation timestamps."""
    timestamp_fields = {
        "last_signed_in": "lastSignedIn",
        "deactivated_at": "deactivatedAt",
    }
    users_df = collection(
        documents_df,
        "users/{student_id}",
        **texts(**{name: STUDENT_DETAILS[name] for name in detail_columns}),
        **{
            name: integer_member(f"{field}._seconds")
            for name, field in timestamp_fields.items()
        },
    )
    timestamp_columns = (
        from_epoch_seconds(col(name)).alias(name) for name in timestamp_fields
    )
    return users_df.select("student_id", *detail_columns, *timestamp_columns)


def with_status(students_df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Add a `student_status` column, evaluated at the start of the `as_of` date."""
    status = (
        when(isnull("last_signed_in"), "Not Active")
        .when(
            col("deactivated_at") < start_of_day(parse_date_argument(as_of)),
            "Deactivated",
        )
        .otherwise(ACTIVE)
    )
    return students_df.withColumn("student_status", status)


def active_students_report(
    spark: SparkSession, namespace: str, as_of: dt.date | str
) -> DataFrame:
    """Run the active student count SQL report against the `students` table in `namespace`."""
    sql_path = Path(__file__).with_name("active_students_report.sql")
    return run_stored_report(
        spark,
        sql_path,
        namespace,
        ["students"],
        as_of=start_of_day(parse_date_argument(as_of)),
    )


def extract_lessons(
    documents_df: DataFrame,
    activity_kinds: Sequence[str] = (FINISHED, OPEN),
    times: Sequence[str] = tuple(LESSON_TIMES),
    scored: bool = True,
) -> DataFrame:
    """Extract finished and open lessons with the requested local timestamps and optional quiz score."""
    quiz_fields = {
        field: integer_member(f"{_QUIZ}.{field}")
        for field in ("correct", "total")
        if scored
    }
    workflows_df = collection(
        documents_df,
        f"users/{{student_id}}/{{activity_kind:{'|'.join(activity_kinds)}}}/{{activity_id}}",
        **texts(lesson_key="someField", label="label"),
        **{name: integer_member(f"{LESSON_TIMES[name]}._seconds") for name in times},
        **quiz_fields,
    )
    typed_columns = {
        name: to_local_time(from_epoch_seconds(col(name)), LOCAL_ZONE) for name in times
    }
    if scored:
        typed_columns["score"] = rounded_ratio(col("correct"), col("total"), 2).cast(
            SCORE
        )
    lessons_df = filter_lessons(
        workflows_df, is_open=col("activity_kind") == OPEN
    ).withColumns(typed_columns)
    return lessons_df.select(
        NAME,
        "activity_kind",
        "student_id",
        "lesson_key",
        course_label(),
        *typed_columns,
    )


def filter_lessons(workflows_df: DataFrame, is_open: Column) -> DataFrame:
    """Drop workflows whose `lesson_key` is null or matches a non-lesson pattern."""
    lesson_key = col("lesson_key")
    filtered_df = drop_patterns(
        workflows_df, lesson_key, NON_LESSON_WORDS, NON_LESSON_PREFIXES
    )
    return filtered_df.filter(
        ~(is_open & lesson_key.contains(NON_LESSON_WORD_WHEN_OPEN))
    )


def course_label() -> Column:
    """Derive `course` from the lesson's label, with a suffix if it is for unregistered students."""
    suffix = when(
        col("lesson_key").contains("unregistered"), " UnRegistered"
    ).otherwise("")
    return concat("label", suffix).alias("course")
