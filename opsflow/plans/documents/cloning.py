"""Clone a donor's device profile and lesson documents to target users to set up demo accounts.

All reads use the snapshot from before the job, so cloning is not transitive within a run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    split_part,
    substring_index,
    when,
    xxhash64,
)

from opsflow.operators import json_members, json_objects
from opsflow.operators.filters import first_failed_rule
from opsflow.operators.json_objects import (
    entries_except,
    select_entries,
    entries,
    build_json_object,
    quote_json_string,
)
from opsflow.operators.keyed import last_per_key, skew_aware_join
from opsflow.plans.documents.state import commit_upsert, with_exists_flag
from opsflow.sinks.store import Store
from opsflow.sources.documents import (
    DATA,
    DOCUMENT_COLUMNS,
    NAME,
    ROOT,
    with_document_columns,
    collection,
    document_name,
)
from opsflow.storage import materialize

# Fields copied from donor to target. Missing device fields default to null, PIN fields to ''.
DEVICE_FIELDS = (
    "lastSignedIn",
    "workflowsLastProcessedAt",
    "appVersion",
    "deviceModel",
    "platform",
    "fcmTokens",
)
PIN_FIELDS = ("iv", "hasPin", "employeePin")

# The employee snapshot embedded in lesson documents: fields copied from the user document, and
# constants shared by all users.
CONTEXT_FIELDS = (
    """managerId appVersion companyName debug deviceModel deviceName email employeeId
                     firstName fullName hasPin inviteCode iv jobTitle language lastName location
                     manager mobilePhone orgId passwordAdmin role team""".split()
)
CONTEXT_CONSTANTS = {
    "deactivatedAt": "",
    "employeePin": None,
    "mdm": False,
    "platform": "ios",
    "startDate": "2020-08-04",
    "timeZone": "",
}


@dataclass(frozen=True)
class CloneResult:
    """Updated target profiles, copied child documents and skipped clone requests."""

    profiles: DataFrame
    children: DataFrame
    skipped: DataFrame


def get_requested_pairs(documents: DataFrame) -> DataFrame:
    """Return the `target_id` and `donor_id` of each `cloneRequests` document."""
    donor_id = json_members.text("donorId")
    requests = collection(documents, "cloneRequests/{target_id}", donor_id=donor_id)
    return requests.select("target_id", "donor_id")


def assign_random_donors(
    targets: DataFrame, donor_ids: Sequence[str], seed: int
) -> DataFrame:
    """Assign a random donor to each distinct `target_id`, deterministically for a given seed."""
    donor_index = pmod(xxhash64(lit(seed), "target_id"), len(donor_ids)).cast("int")
    donor_id = get(lit(list(donor_ids)), donor_index)
    return targets.select("target_id").distinct().withColumn("donor_id", donor_id)


def clone_profiles(
    documents: DataFrame,
    output: str,
    pairs: DataFrame | None = None,
    replace_users: bool = True,
) -> CloneResult:
    """Clone profiles for `pairs` (default: all clone requests) and commit the new state.

    If `replace_users` is False, only child documents are upserted.
    """
    pairs = materialize(
        get_requested_pairs(documents) if pairs is None else pairs, "clone-pairs"
    )
    pair_documents = materialize(
        _filter_pair_documents(documents, pairs), "clone-sources"
    )
    requests = _with_user_documents(pairs, pair_documents)
    with Store(documents.sparkSession, output).commit() as commit:
        skipped = requests.dropna(subset="missing").select(
            "target_id", "donor_id", "missing"
        )
        profiles = commit.write(
            "profiles", merge_profiles(requests.filter(isnull("missing")))
        )
        children = commit.write("children", copy_children(pair_documents, profiles))
        updates = children.select(*DOCUMENT_COLUMNS)
        if replace_users:
            updates = updates.unionByName(profiles.select(*DOCUMENT_COLUMNS))
        commit_upsert(commit, documents, updates)
        skipped = commit.write("skipped_requests", skipped)
    return CloneResult(
        profiles, with_exists_flag(children, pair_documents, "replaced"), skipped
    )


def _filter_pair_documents(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Select all the job's input in one scan: target and donor users and their child documents."""
    user_ids = pairs.select(
        explode(array("target_id", "donor_id")).alias("user_id")
    ).distinct()
    owner_id = split_part(NAME, lit("/"), lit(ROOT.count("/") + 2))
    user_documents = documents.filter(col(NAME).startswith(f"{ROOT}users/")).withColumn(
        "user_id", owner_id
    )
    return skew_aware_join(user_documents, user_ids, "user_id", "semi").select(
        *DOCUMENT_COLUMNS
    )


def _with_user_documents(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each pair to its users' JSON, flagging absent or invalid sides in `missing`."""
    users = collection(documents, "users/{user_id}")
    for side in ("target", "donor"):
        side_users = users.selectExpr(f"user_id AS {side}_id", f"{DATA} AS {side}_data")
        pairs = pairs.join(side_users, f"{side}_id", "left")
        pairs = json_members.read(
            pairs, f"{side}_data", **{side: json_members.is_object()}
        )
    missing_rules = {
        "both": expr("NOT target AND NOT donor"),
        "target": ~col("target"),
        "donor": ~col("donor"),
    }
    return pairs.withColumn("missing", first_failed_rule(missing_rules)).drop(
        "target", "donor"
    )


def merge_profiles(pairs: DataFrame) -> DataFrame:
    """Merge the donor's device and PIN fields into each target's user document."""
    parsed = json_objects.with_parsed_object(pairs, "target_data", "target")
    parsed = json_objects.with_parsed_object(parsed, "donor_data", "donor")
    identity_fields = {
        "id": quote_json_string("target_id"),
        "deviceName": quote_json_string("target_id"),
    }
    profile_json = build_json_object(
        entries_except("target", [*DEVICE_FIELDS, *PIN_FIELDS, *identity_fields]),
        select_entries("donor", DEVICE_FIELDS),
        select_entries("donor", PIN_FIELDS, absent=""),
        entries(identity_fields),
    )
    profiles = with_document_columns(
        parsed, document_name("users", col("target_id")), profile_json
    )
    return profiles.select("target_id", "donor_id", *DOCUMENT_COLUMNS)


def describe_profiles(profiles: DataFrame) -> DataFrame:
    """Extract the cloned profile fields as typed columns."""
    fields = {
        **json_members.texts(
            full_name="fullName", org_id="orgId", device_name="deviceName"
        ),
        "last_signed_in": json_members.integer_member("lastSignedIn._seconds"),
        "workflows_last_processed_at": json_members.integer_member(
            "workflowsLastProcessedAt._seconds"
        ),
        **json_members.texts(
            app_version="appVersion", device_model="deviceModel", platform="platform"
        ),
        "fcm_tokens": json_members.string_array_member("fcmTokens"),
        **json_members.texts(iv="iv", has_pin="hasPin", employee_pin="employeePin"),
    }
    valid_tokens = when(forall("fcm_tokens", isnotnull), col("fcm_tokens"))
    parsed = json_members.read(profiles, DATA, **fields).withColumn(
        "fcm_tokens", valid_tokens
    )
    return parsed.select("target_id", "donor_id", *fields)


def with_context(users: DataFrame, user_id_col: str) -> DataFrame:
    """Add an employee `context` JSON column with the PIN redacted; null for unparseable users."""
    parsed = json_objects.with_parsed_object(users, DATA, "user")
    employee_json = build_json_object(
        entries({"id": quote_json_string(user_id_col)}),
        select_entries("user", CONTEXT_FIELDS),
        entries(CONTEXT_CONSTANTS),
    )
    context = concat(lit('{"employee":'), employee_json, lit("}"))
    return parsed.withColumn("context", when(isnotnull("user"), context)).drop("user")


def rekey(child_id: Column, target_id: Column) -> Column:
    """Rewrite `lesson.DONOR.3` to `lesson.TARGET.3`; null for IDs with under three segments."""
    suffix = regexp_extract(child_id, r"(?s)\A[^.]*+\.[^.]*+(\..*)", 1)
    lesson = substring_index(child_id, ".", 1)
    return concat(lesson, lit("."), target_id, nullif(suffix, lit("")))


def copy_children(documents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Copy donors' child documents to the targets in `profiles`, rewriting IDs and context.

    Copies are deduplicated by document name, keeping the one with the greatest `source_name`.
    """
    targets = with_context(profiles, "target_id").select(
        "donor_id", "target_id", "context"
    )
    sources = collection(documents, "users/{donor_id}/{subcollection}/{child_id}")
    valid_sources = json_members.read(
        sources.join(targets, "donor_id"),
        DATA,
        readable=json_members.is_object(),
        has_workflow=json_members.has("workflowInstanceId"),
        workflow=json_members.text("workflowInstanceId"),
    ).filter("readable")
    rekeyed = valid_sources.withColumn(
        "rekeyed", rekey(col("child_id"), col("target_id"))
    )
    copies = rekeyed.selectExpr(
        "target_id",
        "subcollection",
        "coalesce(rekeyed, child_id) AS new_id",
        f"{NAME} AS source_name",
        f"{DATA} AS source_data",
        "context",
        r"""coalesce(regexp_replace(rekeyed, r'\.[^.]*+\z', ''), if(has_workflow, workflow, ''))
            AS workflow_instance_id""",
    )
    key_cols = ["target_id", "subcollection", "new_id"]
    deduplicated = last_per_key(copies, key_cols, ["source_name"])
    overrides = {
        "id": quote_json_string("new_id"),
        "workflowInstanceId": quote_json_string("workflow_instance_id"),
        "context": col("context"),
    }
    return with_document_columns(
        json_objects.with_parsed_object(deduplicated, "source_data", "source"),
        document_name("users", *map(col, key_cols)),
        build_json_object(
            entries_except("source", list(overrides)), entries(overrides)
        ),
    ).drop("subcollection", "source_data", "source", "context")
