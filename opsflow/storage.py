"""Hadoop file system helpers and scratch storage for intermediate DataFrames."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

_process_roots: dict[str, str] = {}
_scoped_root: ContextVar[str | None] = ContextVar("scoped_root", default=None)


class _OwnedFolders:
    """Tracks the output folders this process created, which only it is allowed to delete."""

    def __init__(self):
        self._folders: set[str] = set()

    def add(self, folder: str) -> None:
        self._folders.add(folder)

    def remove(self, spark: SparkSession, folder: str) -> bool:
        """Delete `folder` if this process owns it, and return whether it was owned."""
        if folder not in self._folders:
            return False
        file_system, location = _get_fs_and_path(spark, folder)
        if not file_system.delete(location, True) and file_system.exists(location):
            raise OSError(f"{folder} could not be removed")
        self._folders.discard(folder)
        return True


owned_folders = _OwnedFolders()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with the file system scheme Spark would use."""
    file_system, location = _get_fs_and_path(spark, path)
    return file_system.makeQualified(location).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or [] if it does not exist."""
    file_system, location = _get_fs_and_path(spark, folder)
    if not file_system.exists(location):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(location)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, location = _get_fs_and_path(spark, path)
    return file_system.exists(location)


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return file and folder URIs matching a path or glob, in `_metadata.file_path` format."""
    file_system, location = _get_fs_and_path(spark, pattern)
    paths = (
        status.getPath().toString() for status in file_system.globStatus(location) or ()
    )
    return [_get_fs_and_path(spark, path)[1].toUri().toString() for path in paths]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, location = _get_fs_and_path(spark, path)
    file_system.create(location, False).close()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`.

    Its contents last until the enclosing `scratch_scope` ends, or else until this process does.
    """
    return f"{_scoped_root.get() or _get_process_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit so long-running jobs do not accumulate them."""
    root = scratch_folder(spark, "scope")
    token = _scoped_root.set(root)
    try:
        yield
    finally:
        _scoped_root.reset(token)
        _remove_scratch_root(*_get_fs_and_path(spark, root))


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write `df` to shared scratch storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing a join strategy. Partition columns move to the end of the schema.
    """
    folder = scratch_folder(df.sparkSession, prefix)
    df.write.partitionBy(*partition_by).parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_count(
    df: DataFrame, prefix: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df`, counting the rows matching `condition` (default: all) during the write."""
    count_expr = F.count("*") if condition is None else count_if(condition)
    materialized_df, (count,) = materialize_with_metrics(df, prefix, count_expr)
    return materialized_df, count


def materialize_with_metrics(
    df: DataFrame, prefix: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize `df`, computing aggregate metrics over all rows during the write."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(metrics))]
    aliased_metrics = (metric.alias(name) for metric, name in zip(metrics, names))
    materialized_df = materialize(df.observe(observation, *aliased_metrics), prefix)
    return materialized_df, [observation.get[name] for name in names]


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, preserving its partitions and their row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{_get_process_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _get_fs_and_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _get_process_root(spark: SparkSession) -> str:
    base_dir = _get_checkpoint_dir(spark)
    if base_dir not in _process_roots:
        _process_roots[base_dir] = f"{base_dir.rstrip('/')}/opsflow-{uuid.uuid4().hex}"
        atexit.register(
            _remove_scratch_root, *_get_fs_and_path(spark, _process_roots[base_dir])
        )
    return _process_roots[base_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _remove_scratch_root(file_system, location) -> None:
    with suppress(Py4JError, OSError):
        file_system.delete(location, True)
