"""Build a report and a chat digest of each school's current course and remaining work."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    try_add,
    try_sum,
    when,
)

from opsflow.functions.pairs import first_value
from opsflow.operators.filters import drop_values
from opsflow.operators.json_members import integer_member, texts
from opsflow.operators.keyed import first_per_key, skew_aware_join
from opsflow.operators.ordering import with_row_number
from opsflow.plans.courses.completion import (
    active_students,
    course_groups,
    get_min_count_candidates,
)
from opsflow.sinks.outbox import Outbox, Sender
from opsflow.sources.documents import NAME, collection, collection_name

# Schools and courses that exist only for testing the app.
TEST_SCHOOLS = ("Test School", "QA Test School", "Regression Test")
TEST_COURSES = (
    "Welcome to Test School",
    "Introduction to QA Test School",
    "University of Regression Test",
)

# Chat digest settings: message name, per-school line captions, and the only accepted status code.
DIGEST_NAME = "CourseProgressPerOrganization"
CAPTIONS = {
    "course": "Current course  : ",
    "next_course": "Next Course     : ",
    "courses_left": "Num courses left: ",
    "num_days_left": "Num days left   : ",
}
SUCCESS_STATUS_CODES = range(200, 201)


def build_course_sequence(catalog_df: DataFrame) -> DataFrame:
    """Return each course's sequence number and the courses and days remaining, including itself."""
    entries_df = collection(
        catalog_df,
        "courseSequence/{entry_id}",
        seq=integer_member("seq"),
        days=integer_member("days"),
        **texts(name="name", alias="alias"),
    ).dropna(subset="seq")
    # The window partition holds one curriculum, which does not grow with the number of students.
    remaining_window = Window.partitionBy(collection_name()).orderBy(desc("seq"))
    days_left = try_sum(coalesce("days", lit(0))).over(remaining_window)
    return entries_df.select(
        "seq",
        NAME,
        "name",
        "alias",
        count("*").over(remaining_window).cast("int").alias("courses_left"),
        days_left.try_cast("int").alias("num_days_left"),
    )


def build_course_lookup(catalog_df: DataFrame) -> DataFrame:
    """Map each course name or alias in the sequence (`spelling`) to an `outlook` struct.

    The struct holds the canonical name, the next course, and the courses and days remaining. If
    entries share a name, alias or sequence number, the earliest entry is used.
    """

    def find_first_entry(field: str, value: Column) -> Column:
        return first_value(col("entries")[field], col("entries"), value)

    curriculum = build_course_sequence(catalog_df).groupBy(collection_name())
    curriculum = curriculum.agg(sort_array(collect_list(struct("*"))).alias("entries"))
    name_variants = array_compact(array_union("entries.name", "entries.alias"))
    name_variant = col("spelling")
    course = col("course")
    entry = col("entry")
    alias_match = find_first_entry("alias", name_variant)
    next_course = find_first_entry("seq", try_add(entry["seq"], lit(1)))["name"].alias(
        "next_course"
    )
    course_details = struct(
        course, next_course, "entry.courses_left", "entry.num_days_left"
    )
    return (
        curriculum.withColumn("spelling", explode(name_variants))
        .withColumn(
            "course",
            when(alias_match.isNull(), name_variant).otherwise(alias_match["name"]),
        )
        .withColumn("entry", find_first_entry("name", course))
        .select(name_variant, course_details.alias("outlook"))
    )


def build_progress_report(
    documents_df: DataFrame,
    catalog_df: DataFrame,
    as_of: dt.date | str,
    excluded_schools: Sequence[str] = TEST_SCHOOLS,
    excluded_courses: Sequence[str] = TEST_COURSES,
) -> DataFrame:
    """Return one row per school name with its current course, next course and remaining work.

    The current course is the one with the fewest completers, with ties broken by fewest current
    students. A course missing from the sequence is kept, with nulls in the other progress columns.
    """
    course_counts_df = course_groups(
        documents_df, active_students(documents_df, as_of), catalog_df
    )
    candidates_df = get_min_count_candidates(course_counts_df).withColumnRenamed(
        "course", "spelling"
    )
    canonical_course = expr("if(outlook IS NULL, spelling, outlook.course)")
    progress_df = skew_aware_join(
        candidates_df, build_course_lookup(catalog_df), "spelling"
    ).select("*", "outlook.*")
    progress_df = progress_df.withColumn("course", canonical_course).drop("outlook")
    progress_df = drop_values(progress_df, col("school_name"), excluded_schools)
    progress_df = drop_values(progress_df, col("course"), excluded_courses)
    current_course_df = first_per_key(
        progress_df, ["school_name"], ["completers", "current_students", "course"]
    )
    return current_course_df.select("school_name", *CAPTIONS)


def format_digest_blocks(report_df: DataFrame, environment: str) -> DataFrame:
    """Format the report as text: an environment header (block 0), then one block per school."""
    template = "\t[%s]\n" + "".join(
        f"\t\t{caption}%s\n" for caption in CAPTIONS.values()
    )
    display_values = (
        expr(f"coalesce(string({name}), 'N/A')") for name in ("school_name", *CAPTIONS)
    )
    school_blocks_df = with_row_number(report_df, ["school_name"], "block_no").select(
        "block_no", format_string(template, *display_values).alias("block_text")
    )
    header = lit(f"[Environment: {environment}]\n")
    return school_blocks_df.union(
        report_df.sparkSession.range(0, 1, 1, 1).select("id", header)
    )


def post_digest(
    blocks_df: DataFrame,
    outbox_path: str,
    sender: Sender | None = None,
    blocks_per_message: int | None = None,
) -> Outbox:
    """Write the blocks to an outbox as one JSON message, and deliver it if `sender` is provided.

    A single task builds the message. If there are too many schools for one task or for the
    receiver, set `blocks_per_message` to paginate the digest.
    """
    sorted_blocks = sort_array(collect_list(struct("block_no", "block_text")))
    text = array_join(sorted_blocks["block_text"], "").alias("text")
    payload = to_json(struct(lit(DIGEST_NAME).alias("name"), text))
    page_index_sql = (
        f"block_no div {blocks_per_message:d}" if blocks_per_message else "0L"
    )
    message_no = expr(f"{page_index_sql} + 1").alias("message_no")
    outbox = Outbox(blocks_df.sparkSession, outbox_path)
    outbox.fill(blocks_df.groupBy(message_no).agg(payload.alias("payload")))
    if sender:
        outbox.deliver(sender, SUCCESS_STATUS_CODES)
    return outbox
