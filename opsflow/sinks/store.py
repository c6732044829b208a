"""Atomic commits across a job's output tables.

    <store>/<table>/commit=00000003-5f2c9a1e/    Parquet files written by one attempt
    <store>/_commits/00000003-5f2c9a1e           marker, created after all tables are written

Readers only see folders that have a commit marker. A job that fails midway therefore leaves the
previous state readable, and a retry writes to new folders. Nothing is renamed or overwritten, so
commits are also atomic on object stores. A store supports a single writer at a time, and a run
never deletes data written by another run.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsflow.functions.sql_text import quoted
from opsflow.storage import (
    create_marker,
    empty_table,
    exists,
    list_names,
    owned_folders,
)

Schema = StructType | str

# Write-mode markers in a table's folder. Without one, each commit replaces the table.
_APPENDED, _MERGED = "_appended", "_merged"


@dataclass(frozen=True)
class Store:
    """A folder of Parquet tables that are modified only through numbered commits."""

    spark: SparkSession
    path: str

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator["Commit"]:
        """Open a commit whose writes become visible when the block exits without an error."""
        if number is None:
            number = max(self.commit_numbers(), default=-1) + 1
        commit = Commit(self, f"{number:08d}-{uuid.uuid4().hex[:8]}")
        yield commit
        create_marker(self.spark, f"{self.path}/_commits/{commit.name}")

    def commit_numbers(self) -> set[int]:
        """Return the numbers of all completed commits."""
        return {int(name.split("-")[0]) for name in self._markers()}

    def commits_of(self, table: str) -> list[str]:
        """Return the completed commits that wrote to a table, oldest first."""
        table_entries = set(list_names(self.spark, f"{self.path}/{table}"))
        return [name for name in self._markers() if f"commit={name}" in table_entries]

    def newest_commits(self, table: str, after: str = "") -> Iterator[str]:
        """Iterate over a table's completed commits, newest first, checking markers lazily."""
        names = (
            name.removeprefix("commit=") for name in reversed(self._folders(table))
        )
        newer = (name for name in names if name > after)
        return (
            name for name in newer if exists(self.spark, f"{self.path}/_commits/{name}")
        )

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        return [
            name
            for name in list_names(self.spark, self.path)
            if not name.startswith("_")
        ]

    def read_current(self, table: str) -> DataFrame:
        """Read all commits of an append-mode table, or the latest of an overwrite-mode table."""
        if exists(self.spark, f"{self.path}/{table}/{_MERGED}"):
            raise ValueError(
                f"{table} is kept as changes, which only the job that owns it merges"
            )
        is_append_mode = exists(self.spark, f"{self.path}/{table}/{_APPENDED}")
        return self.read_all(table) if is_append_mode else self.read_latest(table)

    def read_all(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read all commits of a table. With a schema, a table with no commits reads as empty."""
        return self.read(table, self.commits_of(table), schema)

    def read_latest(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table's latest commit. With a schema, a table with no commits reads as empty."""
        return self.read(table, list(islice(self.newest_commits(table), 1)), schema)

    def read(
        self, table: str, commits: Sequence[str], schema: Schema | None = None
    ) -> DataFrame:
        """Read the given commits of a table. Columns missing from a commit are null."""
        root = f"{self.path}/{table}"
        folders = [f"{root}/commit={name}" for name in commits]
        reader = self.spark.read.option("basePath", root)
        if schema is None:
            if not folders:
                raise FileNotFoundError(f"nothing has been committed to {root}")
            return reader.parquet(*folders).drop("commit")
        if not folders:
            return empty_table(self.spark, schema)
        fields = (
            schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        )
        return (
            reader.schema(fields)
            .parquet(*folders)
            .selectExpr(*map(quoted, fields.names))
        )

    def expire(self, table: str, before: str) -> list[str]:
        """Expire a table's folders, committed or not, that sort before the commit `before`.

        Folders written by this run are deleted. Folders from other runs are returned, for the
        store's owner or a lifecycle rule to delete. Append-mode tables are never expired.
        """
        if exists(self.spark, f"{self.path}/{table}/{_APPENDED}"):
            return []
        expired = (name for name in self._folders(table) if name < f"commit={before}")
        folders = (f"{self.path}/{table}/{name}" for name in expired)
        return [
            folder for folder in folders if not owned_folders.remove(self.spark, folder)
        ]

    def keep_newest(self, table: str, num_commits: int) -> list[str]:
        """Expire all but the latest `num_commits` commits of a table. See `expire`."""
        return self.expire(
            table, min(islice(self.newest_commits(table), num_commits), default="")
        )

    def _folders(self, table: str) -> list[str]:
        names = list_names(self.spark, f"{self.path}/{table}")
        return [name for name in names if name.startswith("commit=")]

    def _mark(self, table: str, mode: str) -> None:
        if not exists(self.spark, marker := f"{self.path}/{table}/{mode}"):
            create_marker(self.spark, marker)

    def _markers(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/_commits")


@dataclass(frozen=True)
class Commit:
    """A single attempt to write to a store."""

    store: Store
    name: str

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        parquet_options: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Replace a table with `df` and return the written rows, read back from storage."""
        folder = self._folder(table)
        df.write.options(**(parquet_options or {})).partitionBy(*partition_by).parquet(
            folder
        )
        owned_folders.add(folder)
        return self.store.read(table, [self.name], df.schema)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to a table and return the written rows, read back from storage."""
        self.store._mark(table, _APPENDED)
        df.write.partitionBy(*partition_by).parquet(self._folder(table))
        return self.store.read(table, [self.name], df.schema)

    def _folder(self, table: str) -> str:
        return f"{self.store.path}/{table}/commit={self.name}"


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table stored as a snapshot plus deltas, so updates write only their changes.

    `merge` reduces any union of snapshot and delta rows to the current rows. It runs on every
    read, and its result is written as a new snapshot every `snapshot_every` updates.
    """

    store: Store
    name: str
    schema: Schema
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 20

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with its deltas."""
        return self.merge(self._unmerged(*self._live_commits()))

    def update(self, commit: Commit, changes_df: DataFrame) -> None:
        """Write changes as part of `commit`, compacting into a new snapshot when one is due."""
        self.store._mark(self.name, _MERGED)
        snapshot, deltas = self._live_commits()
        if len(deltas) + 1 < self.snapshot_every:
            commit.write(f"{self.name}_changes", changes_df)
        else:
            combined_df = self._unmerged(snapshot, deltas).unionByName(changes_df)
            commit.write(self.name, self.merge(combined_df))
            # Readers may still be using the previous snapshot, so expire only older commits.
            for table in (self.name, f"{self.name}_changes"):
                self.store.expire(table, before=max(snapshot, default=""))

    def _live_commits(self) -> tuple[list[str], list[str]]:
        while True:
            snapshot = list(islice(self.store.newest_commits(self.name), 1))
            deltas = list(self.store.newest_commits(f"{self.name}_changes", *snapshot))
            # Retry if a snapshot was committed concurrently: both lists would miss its change.
            if not any(self.store.newest_commits(self.name, *snapshot)):
                return snapshot, deltas

    def _unmerged(self, snapshot: Sequence[str], deltas: Sequence[str]) -> DataFrame:
        changes_df = self.store.read(f"{self.name}_changes", deltas, self.schema)
        return self.store.read(self.name, snapshot, self.schema).unionByName(changes_df)
