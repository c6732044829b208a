"""Expire old states of the document store so that deleted content is not retained.

States are numbered by commit. A *version* spans consecutive states where a document is unchanged.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, collect_list, expr, lag, lead, struct

from opsflow.operators.columns import union_by_name
from opsflow.operators.filters import first_failed_rule
from opsflow.plans.documents.removal import delete_listed_users, purge_tenants
from opsflow.plans.documents.state import (
    STATE_TABLE,
    apply_pending_writes,
    read_state,
    write_state,
)
from opsflow.sinks.store import Store
from opsflow.sources.documents import DATA, NAME
from opsflow.storage import scratch_scope

_VERSIONS_SCHEMA = f"""{NAME} string, first_state int, last_state int, data_sha256 string,
                replaced boolean, expired boolean"""


@dataclass(frozen=True)
class RetentionResult:
    """The `versions` recorded by the latest expiry, and the expired folders not yet deleted."""

    store: Store
    versions: DataFrame
    folders_left: list[str]

    def audit(self, removal_reasons: Mapping[str, int]) -> DataFrame:
        """Report why each version ended (`ended_by`) and whether it is still `readable` in storage.

        `removal_reasons` maps each reason to the last state that contained the affected documents.
        """
        hashes = _read_document_hashes(self.store, self.store.commits_of(STATE_TABLE))
        stored_copies = hashes.groupBy(NAME).agg(
            collect_list(struct("state", "digest")).alias("held")
        )
        readable_expr = """exists(held, copy -> copy.state BETWEEN first_state AND last_state
                                           AND copy.digest <=> data_sha256) <=> true"""
        removal_rules = {
            reason: col("last_state") == state
            for reason, state in removal_reasons.items()
        }
        ended_by = first_failed_rule({"replaced": col("replaced"), **removal_rules})
        audited = self.versions.join(stored_copies, NAME, "left")
        audited = audited.withColumns(
            {"ended_by": ended_by, "readable": expr(readable_expr)}
        )
        return audited.drop("replaced", "expired", "held")


def apply_requests(documents: DataFrame, output: str, keep: int = 1) -> RetentionResult:
    """Commit an export, apply its writes, purges and deletes in order, then expire old states."""
    spark = documents.sparkSession
    write_state(documents, output)
    for job in (apply_pending_writes, purge_tenants, delete_listed_users):
        # Exiting the scope cleans up the job's intermediate data.
        with scratch_scope(spark):
            job(read_state(spark, output), output)
    return expire_states(spark, output, keep)


def expire_states(spark: SparkSession, path: str, keep: int = 1) -> RetentionResult:
    """Expire all but the latest `keep` states, along with side tables that describe older ones.

    Version metadata, without content, is first recorded in the `versions` table. Expired folders
    written by this run are then deleted. Jobs never delete another run's output, so those folders
    are returned for the store's owner to delete. Retained states are never modified, and reruns
    do not record duplicates.
    """
    if keep < 1:
        raise ValueError("at least the newest state must be kept")
    store = Store(spark, path)
    expired = {
        name for (name,) in store.read_all("expired_states", "name string").collect()
    }
    states = [name for name in store.commits_of(STATE_TABLE) if name not in expired]
    if not states:
        raise FileNotFoundError(f"{path} holds no documents")
    if expiring := states[:-keep]:
        is_expired = col("last_state") <= _parse_commit_number(expiring[-1])
        with store.commit() as commit:
            commit.append(
                "versions",
                _build_version_history(store, states).withColumn("expired", is_expired),
            )
            commit.append(
                "expired_states", spark.sql("SELECT explode(?) AS name", [expiring])
            )
    oldest_retained = states[-keep:][0]
    remaining_folders = store.expire(STATE_TABLE, before=oldest_retained)
    # A commit's side tables describe its changes, so they may contain data from the previous state.
    for table in sorted(set(store.tables()) - {STATE_TABLE}):
        remaining_folders += store.expire(
            table, before=f"{_parse_commit_number(oldest_retained) + 1:08d}"
        )
    return RetentionResult(
        store, store.read_latest("versions", _VERSIONS_SCHEMA), remaining_folders
    )


def _build_version_history(store: Store, states: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(NAME).orderBy("place")
    state_index = col("place")
    in_previous_state = (lag(state_index).over(window) == state_index - 1).eqNullSafe(
        True
    )
    is_new_version = ~(
        in_previous_state & lag("digest").over(window).eqNullSafe(col("digest"))
    )
    in_next_state = (lead(state_index).over(window) == state_index + 1).eqNullSafe(True)
    return (
        _read_document_hashes(store, states)
        .withColumns({"begins": is_new_version, "is_followed": in_next_state})
        .withColumn("first_state", F.max(expr("if(begins, state, NULL)")).over(window))
        .groupBy(NAME, "first_state")
        .agg(
            F.max("state").alias("last_state"),
            F.max("digest").alias("data_sha256"),
            bool_and("is_followed").alias("replaced"),
        )
    )


def _read_document_hashes(store: Store, states: Sequence[str]) -> DataFrame:
    return union_by_name(
        store.read(STATE_TABLE, [name], f"{NAME} string, {DATA} string").selectExpr(
            NAME,
            f"{state_index} AS place",
            f"{_parse_commit_number(name)} AS state",
            f"sha2({DATA}, 256) AS digest",
        )
        for state_index, name in enumerate(states)
    )


def _parse_commit_number(commit_name: str) -> int:
    return int(commit_name.partition("-")[0])
