"""Exports from the document store: user lists, matching documents and workflow labels."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    when,
)

from opsflow.operators import json_members
from opsflow.operators.filters import drop_patterns, keep_values
from opsflow.operators.json_members import text, texts
from opsflow.operators.ordering import with_row_number
from opsflow.sinks.exports import read_tsv, write_tsv_per_key
from opsflow.sinks.files import write_files
from opsflow.sources.binary_files import read_files
from opsflow.sources.documents import DATA, NAME, collection, find_documents

# Maps user export columns to their TSV headers.
USER_HEADERS = {
    "org_name": "Org_Name",
    "user_id": "User_Id",
    "first_name": "User_FirstName",
    "last_name": "User_LastName",
    "mobile_phone": "User_MobilePhone",
    "email": "User_Email",
    "employee_id": "Employee_Id",
    "manager_id": "Manager_Id",
    "manager": "Manager",
    "status": "Status",
}

# A global workflow whose key contains one of these words is housekeeping, not a lesson.
HOUSEKEEPING_WORDS = (
    """Feedback weekdayCheckIn tos onboarding top high shout follow manager
                        passcode Covid never reports demo""".split()
)


@dataclass(frozen=True)
class UserExport:
    """Exported users as read back from the files (nulls become ''), and user counts per org."""

    users: DataFrame
    users_per_org: DataFrame


@dataclass(frozen=True)
class DocumentExport:
    """Exported documents as read back from the files, and matches that were not JSON objects."""

    documents: DataFrame
    unreadable: DataFrame


def get_org_users(documents: DataFrame) -> DataFrame:
    """Return the users of existing organisations. A user's `id` field is set on first sign-in."""
    user_fields = texts(
        first_name="firstName",
        last_name="lastName",
        mobile_phone="mobilePhone",
        email="email",
        employee_id="employeeId",
        manager_id="managerId",
        manager="manager",
    )
    users = collection(
        documents, "users/{own_id}", org_id=text("orgId"), id=text("id"), **user_fields
    )
    orgs = collection(documents, "orgs/{org_id}", org_name=text("name"))
    has_signed_in = isnotnull("id")
    derived_cols = {
        "user_id": coalesce("id", "own_id"),
        "employee_id": when(has_signed_in, col("employee_id")),
        "status": when(has_signed_in, "user_has_logged_in").otherwise(
            "user_never_logged_in"
        ),
    }
    org_users = users.join(orgs.select("org_id", "org_name"), "org_id")
    return org_users.withColumns(derived_cols).select("org_id", *USER_HEADERS)


def export_users(
    documents: DataFrame,
    output: str,
    org_id: str | None = None,
    epoch: int | None = None,
) -> UserExport:
    """Export the users of one or all orgs as fully quoted TSV, partitioned by org.

    Each partition is `output/<epoch>/list=<epoch>_<org>_users`. Orgs without users are skipped.
    """
    users = keep_values(
        get_org_users(documents), col("org_id"), None if org_id is None else [org_id]
    )
    if org_id is None or not users.isEmpty():
        epoch = epoch or int(time.time())
        partition_key = format_string(f"{epoch:d}_%s_users", "org_id").alias("list")
        export_rows = users.select(*USER_HEADERS, partition_key).withColumnsRenamed(
            USER_HEADERS
        )
        write_tsv_per_key(
            export_rows.hint("rebalance", "list"), "list", f"{output}/{epoch}"
        )
        exported = read_tsv(
            users.sparkSession, f"{output}/{epoch}", [*USER_HEADERS, "list"]
        )
        parsed_org_id = regexp_extract("list", r"(?s)_(.*)_users", 1).alias("org_id")
        users = exported.select(parsed_org_id, *USER_HEADERS)
    return UserExport(users, users.groupBy("org_id").agg(count("*").alias("users")))


def export_matching(
    documents: DataFrame,
    output: str,
    subcollection: str,
    keyword: str,
    user_id: str | None = None,
) -> DocumentExport:
    """Export users' child documents whose ID contains `keyword` to `output/<user>/<id>.doc`."""
    candidates = find_documents(
        documents, f"users/{{user_id}}/{subcollection}/{{child_id}}", {}, keyword
    )
    candidates = keep_values(
        candidates, col("user_id"), None if user_id is None else [user_id]
    )
    matches = json_members.read(
        candidates, DATA, readable=json_members.is_object(), label=text("label")
    ).withColumn("file_name", concat("child_id", lit(".doc")))
    files = matches.filter("readable").select(
        "user_id",
        "file_name",
        "label",
        array("user_id", "file_name").alias("place"),
        col(DATA).cast("binary").alias("content"),
    )
    exported = read_files(write_files(files, output), output)
    return DocumentExport(
        exported.selectExpr(
            "user_id", "file_name", "label", "string(content) AS exported_json"
        ),
        matches.filter("NOT readable").select(NAME, DATA),
    )


def list_workflow_labels(
    catalog: DataFrame, exclude_patterns: Sequence[str] = HOUSEKEEPING_WORDS
) -> DataFrame:
    """Return the distinct global workflow labels, numbered in order of their minimum key."""
    label = text("states.main.mobileFlow.label")
    workflows = collection(catalog, "globalWorkflows/{key}", label=label)
    labelled = drop_patterns(workflows, col("key"), exclude_patterns).dropna(
        subset="label"
    )
    labels = labelled.groupBy("label").agg(
        count("*").alias("workflows"), F.min("key").alias("first_key")
    )
    numbered = with_row_number(labels, ["first_key"], "list_position")
    return numbered.withColumn("list_position", col("list_position").cast("int"))
