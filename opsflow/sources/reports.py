"""Run SQL reports stored in files."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def run_stored_report(
    spark: SparkSession,
    sql_file: Path,
    namespace: str,
    tables: Sequence[str],
    **parameters: object,
) -> DataFrame:
    """Run a report against the tables of one namespace.

    The SQL references each of `tables` as `IDENTIFIER(:table)` and each parameter as `:parameter`.
    Both are bound by Spark, never interpolated into the query.
    """
    qualified_names = {table: f"{namespace}.{table}" for table in tables}
    return spark.sql(
        sql_file.read_text(encoding="utf-8"), args={**qualified_names, **parameters}
    )
