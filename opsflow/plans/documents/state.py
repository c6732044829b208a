"""Read and commit document store states (full snapshots), and apply pending writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from opsflow.functions.text import is_non_empty
from opsflow.operators.filters import first_failed_rule
from opsflow.operators.json_members import integer_member, string
from opsflow.operators.keyed import delete, last_per_key, upsert
from opsflow.sinks.store import Commit, Store
from opsflow.sources.documents import (
    DOCUMENT_COLUMNS,
    NAME,
    with_document_columns,
    collection,
    document_name,
)
from opsflow.storage import materialize

STATE_TABLE = "documents"


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed state from the store at `path`."""
    return Store(spark, path).read_latest(STATE_TABLE).select(*DOCUMENT_COLUMNS)


def write_state(documents: DataFrame, output: str) -> DataFrame:
    """Commit a document export unchanged as the new state."""
    with Store(documents.sparkSession, output).commit() as commit:
        return commit.write(STATE_TABLE, documents.select(*DOCUMENT_COLUMNS))


def commit_upsert(
    commit: Commit, documents: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert `updates` into `documents` and write the result as the new state."""
    return commit.write(
        STATE_TABLE, upsert(documents.select(*DOCUMENT_COLUMNS), updates, NAME)
    )


def commit_delete(
    commit: Commit, documents: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Remove `deletes` from `documents` and write the result as the new state."""
    return commit.write(
        STATE_TABLE, delete(documents.select(*DOCUMENT_COLUMNS), deletes, NAME)
    )


def with_exists_flag(
    updates: DataFrame, documents: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking updates whose document name is already in `documents`."""
    existing = (
        documents.select(NAME)
        .join(updates, NAME, "left_semi")
        .withColumn(flag_col, lit(True))
    )
    return updates.join(existing, NAME, "left").fillna({flag_col: False})


def apply_pending_writes(documents: DataFrame, output: str) -> DataFrame:
    """Apply the `pendingWrites` documents and return the committed state.

    Each write upserts its `body` as the entire document at `path`; the latest write per path wins.
    Each document's `outcome` is 'inserted', 'replaced' or 'kept'. Writes without a path or body go
    to the store's `rejected_writes` table.
    """
    fields = {
        "path": string("path"),
        "body": string("body"),
        "written_at": integer_member("writtenAt._seconds"),
    }
    rejection_rules = {
        "no_path": ~is_non_empty(col("path")),
        "no_body": ~is_non_empty(col("body")),
    }
    pending = collection(documents, "pendingWrites/{write_id}", **fields)
    pending = materialize(
        pending.withColumn("reason", first_failed_rule(rejection_rules)), "writes"
    )
    current = delete(documents.select(*DOCUMENT_COLUMNS), pending, NAME)

    accepted = pending.filter(isnull("reason")).select(NAME, *fields)
    latest_writes = last_per_key(accepted, ["path"], ["written_at", NAME])
    updates = with_document_columns(
        latest_writes, document_name(col("path")), col("body")
    )
    updates = with_exists_flag(updates, current, "existed").withColumn(
        "outcome", expr("if(existed, 'replaced', 'inserted')")
    )
    with Store(documents.sparkSession, output).commit() as commit:
        rejected = pending.dropna(subset="reason").select(*DOCUMENT_COLUMNS, "reason")
        commit.write("rejected_writes", rejected)
        existing = current.withColumn("outcome", lit("kept"))
        return commit.write(STATE_TABLE, upsert(existing, updates, NAME))
