"""Which active students have completed which courses, and the counts per school."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from opsflow.functions.numbers import rounded_mean
from opsflow.operators.columns import union_by_name
from opsflow.operators.json_members import text
from opsflow.operators.keyed import skew_aware_join
from opsflow.plans.courses import activity
from opsflow.plans.courses.activity import ACTIVE, FINISHED, SCHOOL_KEYS, SCORE
from opsflow.sources.documents import collection
from opsflow.storage import materialize

# The lessons of this course were split in two at this local time, so earlier ones count double.
SPLIT_COURSE = "Some Course Name"
SPLIT_AT = "2020-11-16 10:00:00"

_SCHOOL_COURSE_KEYS = ["school_id", "course"]


def count_lessons_per_course(catalog: DataFrame) -> DataFrame:
    """The `number_of_lessons` that the catalog has for each course."""
    workflows = collection(
        catalog,
        "globalWorkflows/{lesson_key}",
        label=text("states.main.mobileAppFlow.label"),
    )
    offered = activity.filter_lessons(workflows, is_open=lit(True))
    return offered.groupBy(activity.course_label()).agg(
        count("*").alias("number_of_lessons")
    )


def active_students(documents: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The students who are active on a day, with their school."""
    everyone = activity.with_status(activity.students(documents, SCHOOL_KEYS), as_of)
    return everyone.filter(col("student_status") == ACTIVE).select(
        "student_id", *SCHOOL_KEYS
    )


def aggregate_student_courses(
    lessons: DataFrame, students: DataFrame, catalog: DataFrame
) -> DataFrame:
    """One row per student and course of which they have a finished or an open lesson."""
    finished = col("activity_kind") == FINISHED
    before_split = col("time_completed") < lit(SPLIT_AT).cast("timestamp_ntz")
    measures = [
        bool_or(finished).alias("has_finished"),
        bool_or(~finished).alias("has_open"),
        count_distinct(when(finished, col("lesson_key"))).alias("distinct_lessons"),
        (count_if(finished) + count_if(finished & before_split)).alias(
            "weighted_lessons"
        ),
    ]
    if "score" in lessons.columns:
        mean = rounded_mean(when(finished, col("score")), 2)
        measures.append(mean.cast(SCORE).alias("avg_score"))
    completed = (
        when(col("course") == SPLIT_COURSE, col("weighted_lessons"))
        .when(isnotnull("school_id"), col("distinct_lessons"))
        .otherwise(0)
    )
    status = "if(completed_lessons >= number_of_lessons, 'complete', 'current_course')"
    per_course = (
        lessons.groupBy("student_id", "course")
        .agg(*measures)
        .join(students, "student_id")
    )
    return (
        skew_aware_join(per_course, count_lessons_per_course(catalog), "course")
        .withColumn("completed_lessons", completed)
        .withColumn("course_status", expr(status))
    )


def compute_course_completion(
    documents: DataFrame, catalog: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """For every active student and begun course: whether it is complete, and the mean score."""
    history = activity.extract_lessons(documents, [FINISHED], times=["time_completed"])
    return aggregate_student_courses(
        history, active_students(documents, as_of), catalog
    ).select(
        "student_id",
        "course",
        *SCHOOL_KEYS,
        "completed_lessons",
        "number_of_lessons",
        "avg_score",
        "course_status",
    )


def course_groups(
    documents: DataFrame, students: DataFrame, catalog: DataFrame
) -> DataFrame:
    """The `completers` and `current_students` per school id, school name and course.

    A count is null, not 0, where nobody has a finished, or an open, lesson of the course.
    """
    lessons = activity.extract_lessons(
        documents, times=["time_completed"], scored=False
    )
    counts = (
        "sum(int(course_status = 'complete')) FILTER (WHERE has_finished) AS completers",
        "sum(1) FILTER (WHERE has_open) AS current_students",
    )
    groups = aggregate_student_courses(lessons, students, catalog).groupBy(
        *SCHOOL_KEYS, "course"
    )
    return materialize(groups.agg(*map(expr, counts)), "course-groups")


def count_students_by_school_course(
    documents: DataFrame, catalog: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Per school and course, how many active students completed it and how many are on it now.

    The two counts are matched by school id, so every spelling of a school's name among the
    completers is paired with every one among the current students. The row takes the former.
    """
    students = materialize(active_students(documents, as_of), "students")
    groups = course_groups(documents, students, catalog)
    history = groups.dropna(subset="completers").drop("current_students")
    current = groups.dropna(subset="current_students").drop("completers")
    current = current.withColumnRenamed("school_name", "current_name")
    head_counts = students.groupBy("school_id").agg(count("*").alias("active_students"))
    # Unlike a full join, these two can be split where a school is large.
    only_current = current.join(history, _SCHOOL_COURSE_KEYS, "left_anti")
    paired = union_by_name(
        [history.join(current, _SCHOOL_COURSE_KEYS, "left"), only_current]
    )
    return skew_aware_join(paired, head_counts, "school_id").select(
        "school_id",
        coalesce("school_name", "current_name").alias("school_name"),
        "course",
        "completers",
        "current_students",
        "active_students",
    )


def get_min_count_candidates(groups: DataFrame) -> DataFrame:
    """The rows of `school_course_counts` that can be a school's lowest, without forming all pairs.

    Named completers need only the fewest current students of their school and course. Current
    students show under their own name beside nameless completers, or where there are none at all.
    """
    across_names = groups.groupBy(*_SCHOOL_COURSE_KEYS).agg(
        F.min("current_students").alias("fewest_current"),
        F.max("completers").alias("any_completers"),
        F.max(when(isnull("school_name"), col("completers"))).alias(
            "nameless_completers"
        ),
    )
    both_sides = """stack(2,
        completers, fewest_current,
        completers IS NOT NULL AND (school_name IS NOT NULL OR fewest_current IS NULL),
        nameless_completers, current_students,
        current_students IS NOT NULL AND (nameless_completers IS NOT NULL OR any_completers IS NULL)
    ) AS (completers, current_students, shown)"""
    sides = skew_aware_join(groups, across_names, _SCHOOL_COURSE_KEYS).selectExpr(
        *SCHOOL_KEYS, "course", both_sides
    )
    return sides.filter("shown").drop("shown")
