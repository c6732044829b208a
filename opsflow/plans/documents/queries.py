"""Document jobs that run on a data directory's `store_documents` and `course_catalog` tables."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.plans.documents import (
    audit,
    cloning,
    exports,
    removal,
    retention,
    state,
    users,
)
from opsflow.sources.documents import NAME, collection, find_documents
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder

SEARCHED_SUBCOLLECTION = "actions"
SEARCH_WORD = "Risk"


def clone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the clone requests and return each target's updated profile."""
    result = cloning.clone_profiles(
        _read_documents(spark, data_dir), _output_dir(spark)
    )
    return cloning.describe_profiles(result.profiles)


def clone_child_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each donor's child documents to its target and list the copies."""
    documents = _read_documents(spark, data_dir)
    result = cloning.clone_profiles(documents, _output_dir(spark), replace_users=False)
    return result.children.select(
        NAME, "source_name", "target_id", "new_id", "workflow_instance_id", "replaced"
    )


def employee_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee snapshot embedded in lesson documents for each parseable user."""
    all_users = collection(
        read_table(spark, data_dir, "store_documents"), "users/{user_id}"
    )
    snapshots = cloning.with_context(all_users, "user_id")
    return snapshots.selectExpr("user_id", "context AS context_json").dropna()


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending writes and return the new state."""
    new_state = state.apply_pending_writes(
        _read_documents(spark, data_dir), _output_dir(spark)
    )
    return new_state.drop("document_id")


def tenant_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the purge requests and list the deleted documents."""
    return removal.purge_tenants(_read_documents(spark, data_dir), _output_dir(spark))


def delete_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and list the deleted users."""
    return removal.delete_listed_users(
        _read_documents(spark, data_dir), _output_dir(spark)
    )


def store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply writes, purges and deletes, expire old states, and audit each document version."""
    result = retention.apply_requests(
        _read_documents(spark, data_dir), _output_dir(spark)
    )
    return result.audit({"consumed": 0, "purged": 1, "deleted": 2})


def orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents whose parent user or organisation is missing."""
    return removal.find_orphans(_read_documents(spark, data_dir))


def seed_org_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a test manager and a test employee to every organisation and return the new users."""
    return users.seed_users(_read_documents(spark, data_dir), _output_dir(spark))


def manager_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's manager chain to its root."""
    return users.resolve_manager_chains(_read_documents(spark, data_dir))


def manager_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user documents with the manager role."""
    return find_documents(
        _read_documents(spark, data_dir), "users/{user_id}", {"role": "manager"}
    )


def org_user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every organisation's users and return the rows read back from the files."""
    return exports.export_users(
        _read_documents(spark, data_dir), _output_dir(spark)
    ).users


def export_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export open actions whose ID contains "Risk" and return them as read back from the files."""
    documents = _read_documents(spark, data_dir)
    output = _output_dir(spark)
    return exports.export_matching(
        documents, output, SEARCHED_SUBCOLLECTION, SEARCH_WORD
    ).documents


def workflow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global workflow labels, excluding housekeeping workflows."""
    return exports.list_workflow_labels(read_table(spark, data_dir, "course_catalog"))


def document_json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's JSON validity and top-level JSON type."""
    return audit.validate_json(read_table(spark, data_dir, "store_documents"))


def collection_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in each collection."""
    return audit.profile_schema(read_table(spark, data_dir, "store_documents"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_documents")


def _output_dir(spark: SparkSession) -> str:
    return scratch_folder(spark, "documents")
