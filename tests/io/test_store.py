import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from opsflow import storage
from opsflow.sinks.store import MergedTable, Store
from tests.support import collect_sorted_rows, table


def test_interrupted_commit_preserves_previous_state(spark, output):
    store = Store(spark, output)
    with store.commit() as commit:
        commit.write("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.write("numbers", spark.range(5, 6))
        raise KeyboardInterrupt
    assert collect_sorted_rows(store.read_latest("numbers")) == [(0,)]

    with store.commit() as commit:
        commit.write("numbers", spark.range(7, 8))
    assert collect_sorted_rows(store.read_latest("numbers")) == [(7,)]
    assert collect_sorted_rows(store.read_all("numbers")) == [(0,), (7,)]


def test_missing_table_is_empty_with_schema_and_raises_without(spark, output):
    assert (
        collect_sorted_rows(Store(spark, output).read_all("numbers", "id bigint")) == []
    )
    with pytest.raises(FileNotFoundError):
        Store(spark, output).read_latest("numbers")


def test_merged_table_is_consistent_across_snapshots(spark, output):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    store = Store(spark, output)
    schema = "key string, total bigint"
    totals = MergedTable(store, "totals", schema, sum_by_key, snapshot_every=2)
    for num_updates in range(1, 6):
        with store.commit() as commit:
            totals.update(commit, table(spark, schema, [("a", 1), ("b", 10)]))
        assert collect_sorted_rows(totals.read()) == [
            ("a", num_updates),
            ("b", 10 * num_updates),
        ]
    assert (
        len(store.commits_of("totals")) == len(store.commits_of("totals_changes")) == 2
    )
    with pytest.raises(ValueError, match="changes"):
        store.read_current("totals")


def test_reads_respect_write_mode_and_only_overwritten_versions_expire(
    spark, tmp_path, output
):
    store = Store(spark, output)
    for i in range(2):
        with store.commit() as commit:
            commit.append("log", spark.range(i, i + 1))
            commit.write("state", spark.range(i, i + 1))
    unowned_store = Store(spark, shutil.copytree(output, str(tmp_path / "copy")))
    (skipped_path,) = unowned_store.keep_newest("state", 1)
    assert Path(skipped_path).is_dir() and "commit=00000000" in skipped_path

    assert store.keep_newest("log", 1) == store.keep_newest("state", 1) == []
    assert collect_sorted_rows(store.read_current("log")) == [(0,), (1,)]
    assert (
        collect_sorted_rows(store.read_current("state"))
        == collect_sorted_rows(store.read_all("state"))
        == [(1,)]
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outside_df = storage.materialize(spark.range(1), "outside")
    with storage.scratch_scope(spark):
        folder = storage.scratch_folder(spark, "inside")
        spark.range(1).write.parquet(folder)
    assert not Path(folder).exists()
    assert collect_sorted_rows(outside_df) == [(0,)]


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(SimpleNamespace(conf={}, sparkContext=sc), "any")
