"""Course jobs that run on the `store_documents` and `course_catalog` tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opsflow.plans.courses import activity, completion, difficulty, progress
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder

AS_OF = dt.date(2021, 3, 1)
ENVIRONMENT = "Production"


def student_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each student as active, deactivated or never active."""
    students_df = activity.students(read_table(spark, data_dir, "store_documents"))
    return activity.with_status(students_df, AS_OF).drop("deactivated_at")


def active_students_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the active student count SQL report against a temporary view of the exported students."""
    students_df = activity.students(
        read_table(spark, data_dir, "store_documents"), activity.SCHOOL_KEYS
    )
    students_df.createGlobalTempView("students")
    try:
        return activity.active_students_report(spark, "global_temp", AS_OF)
    finally:
        spark.catalog.dropGlobalTempView("students")


def lesson_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all finished and open lessons with their course, local timestamps and quiz score."""
    return activity.extract_lessons(_read_documents(spark, data_dir))


def student_course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active student's completion status for every course they have started."""
    return completion.compute_course_completion(
        *_read_documents_and_catalog(spark, data_dir), AS_OF
    )


def school_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completers and current students per school and course."""
    return completion.count_students_by_school_course(
        *_read_documents_and_catalog(spark, data_dir), AS_OF
    )


def course_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's current course, next course and remaining work."""
    return progress.build_progress_report(
        *_read_documents_and_catalog(spark, data_dir), AS_OF
    )


def course_progress_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the progress report to an outbox as a chat message and return its text blocks."""
    blocks_df = progress.format_digest_blocks(
        course_progress_report(spark, data_dir), ENVIRONMENT
    )
    progress.post_digest(blocks_df, scratch_folder(spark, "digest"))
    return blocks_df


def lesson_difficulty_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lesson's expected quiz score for an average student."""
    history_df = activity.extract_lessons(
        _read_documents(spark, data_dir), [activity.FINISHED], times=[]
    )
    return difficulty.estimate_lesson_difficulty(history_df)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_documents")


def _read_documents_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_documents(spark, data_dir), read_table(
        spark, data_dir, "course_catalog"
    )
