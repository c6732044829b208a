"""Shared test helpers."""

import datetime as dt
import io
import itertools
import json
import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from opsflow.sources.documents import ROOT
from opsflow.sources.tables import SCHEMAS


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_input_table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return table(spark, SCHEMAS[name], rows)


def documents(spark: SparkSession, data_by_path: Mapping[str, object]) -> DataFrame:
    """Build a document export. Dicts are serialized to JSON; strings and None are kept as is."""
    rows = [
        (
            ROOT + path,
            path.split("/")[-1],
            json.dumps(data) if isinstance(data, dict) else data,
        )
        for path, data in data_by_path.items()
    ]
    return make_input_table(spark, "store_documents", rows)


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def evaluate(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = table(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_rows(df.select("place", column_fn(df.value)))
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = (map(_normalize_value, column.to_pylist()) for column in result.columns)
    return sorted(zip(*values), key=_sort_key)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def utc(text: str) -> dt.datetime:
    """Parse a naive ISO timestamp as a timezone-aware UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def naive_datetime(text: str) -> dt.datetime:
    """Parse a naive ISO timestamp for comparison with `collect_sorted_rows` output."""
    return dt.datetime.fromisoformat(text)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result, within floating-point tolerance."""
    expected_table = run_sql(sql, data_dir)
    assert result_df.columns == expected_table.column_names
    actual = collect_sorted_rows(result_df)
    expected = collect_sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value: object) -> object:
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (True, tuple(map(_sort_key, value)))
    return (value is not None, value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
