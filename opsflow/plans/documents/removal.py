"""Delete organisations and users, and find documents orphaned by earlier deletions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr

from opsflow.operators.columns import union_by_name
from opsflow.operators.json_members import string_array_member, text, texts
from opsflow.operators.keyed import with_key_exists
from opsflow.plans.documents.state import commit_delete
from opsflow.sinks.store import Store
from opsflow.sources.documents import NAME, collection, collection_name
from opsflow.storage import materialize

# Org-scoped collections. The foreign key is `org_id` in `orgConfigs` and `orgId` elsewhere.
OWNED_COLLECTIONS = (
    "users",
    "mobileNotifications",
    "workflows",
    "trendAggregates",
    "trendEvents",
    "orgConfigs",
)
PURGED_SUBCOLLECTIONS = ("actions", "history")


def get_org_owned_documents(documents: DataFrame) -> DataFrame:
    """Return documents in org-scoped collections with their `org_id`, or null if it is unset."""
    pattern = f"{{collection:{'|'.join(OWNED_COLLECTIONS)}}}/{{own_id}}"
    org_documents = collection(
        documents, pattern, **texts(camel_case="orgId", snake_case="org_id")
    )
    org_id_expr = "if(collection = 'orgConfigs', snake_case, camel_case) AS org_id"
    return org_documents.selectExpr(NAME, "collection", "own_id", org_id_expr)


def build_purge_manifest(documents: DataFrame) -> DataFrame:
    """List the documents to delete for `purgeRequests` that reference an existing organisation."""
    requests = collection(documents, "purgeRequests/{request_id}", org_id=text("orgId"))
    orgs = collection(documents, "orgs/{org_id}").select(NAME, "org_id")
    target_orgs = materialize(
        orgs.join(requests.select("org_id").distinct(), "org_id"), "purged-orgs"
    )
    org_documents = materialize(
        get_org_owned_documents(documents).join(target_orgs.drop(NAME), "org_id"),
        "purged",
    )
    users = org_documents.filter("collection = 'users'").selectExpr(
        "own_id AS user_id", "org_id"
    )
    pattern = f"users/{{user_id}}/{{subcollection:{'|'.join(PURGED_SUBCOLLECTIONS)}}}/{{child_id}}"
    children = collection(documents, pattern).join(users, "user_id")
    manifests = (
        df.select(NAME, collection_name(), "org_id")
        for df in (target_orgs, org_documents, children)
    )
    return union_by_name(manifests)


def purge_tenants(documents: DataFrame, output: str) -> DataFrame:
    """Purge the requested organisations, commit the new state and return the `removed` manifest.

    The manifest and state are committed atomically, so an interruption cannot orphan children.
    """
    with Store(documents.sparkSession, output).commit() as commit:
        removed = commit.write("removed", build_purge_manifest(documents))
        commit_delete(commit, documents, removed)
    return removed


def listed_users(documents: DataFrame) -> DataFrame:
    """Return users whose ID or last name is in the `values` of their org's `deleteRequests`."""
    requests = collection(
        documents,
        "deleteRequests/{request_id}",
        org_id=text("orgId"),
        values=string_array_member("values"),
    )
    delete_keys = materialize(
        requests.select("org_id", explode("values")), "listed-users"
    )
    users = collection(
        documents, "users/{user_id}", **texts(org_id="orgId", last_name="lastName")
    )
    users = users.select(NAME, "user_id", "org_id", "last_name")
    for key_col, flag_col in (("user_id", "by_id"), ("last_name", "by_name")):
        users = with_key_exists(
            users, delete_keys.toDF("org_id", key_col), ["org_id", key_col], flag_col
        )
    matched_by = "CASE WHEN by_id AND by_name THEN 'both' WHEN by_id THEN 'id' ELSE 'last_name' END"
    matched = users.filter("by_id OR by_name").withColumn(
        "matched_by", expr(matched_by)
    )
    return matched.drop("by_id", "by_name")


def delete_listed_users(documents: DataFrame, output: str) -> DataFrame:
    """Commit a new state without the listed users and return them with a `children_left` count.

    The delete does not cascade to child documents.
    """
    with Store(documents.sparkSession, output).commit() as commit:
        removed = commit.write("removed", listed_users(documents))
        commit_delete(commit, documents, removed)
    child_counts = (
        _get_child_documents(documents)
        .groupBy("user_id")
        .agg(count("*").alias("children_left"))
    )
    return (
        removed.drop(NAME)
        .join(child_counts, "user_id", "left")
        .fillna({"children_left": 0})
    )


def find_orphans(documents: DataFrame) -> DataFrame:
    """Find documents that reference a missing user or organisation, or lack a required org ID."""
    users = collection(documents, "users/{user_id}")
    without_user = _get_child_documents(documents).join(users, "user_id", "left_anti")
    orgs = collection(documents, "orgs/{org_id}")
    without_org = get_org_owned_documents(documents).join(orgs, "org_id", "left_anti")
    org_reason = "if(org_id <> '', 'no_org', 'no_org_id') AS reason"
    return union_by_name(
        [
            without_user.selectExpr(
                NAME, "'no_user' AS reason", "user_id AS missing_id"
            ),
            without_org.selectExpr(
                NAME, org_reason, "nullif(org_id, '') AS missing_id"
            ),
        ]
    )


def _get_child_documents(documents: DataFrame) -> DataFrame:
    return collection(documents, "users/{user_id}/{subcollection}/{child_id}")
