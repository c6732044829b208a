"""Column transformations. Each uses a single projection, regardless of the number of columns."""

import functools
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from opsflow.functions.text import TRUNCATED_NAME_BYTES, MAX_NAME_BYTES


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive or nondeterministic column that is evaluated only once per row.

    With `withColumn`, the optimizer inlines the expression into every downstream filter that uses
    it. Wrapping the expression in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(name))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name."""
    return _rename_columns(df, [name.lower() for name in df.columns])


def rename_by_map(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using `column_mapping`, ignoring entries for missing columns."""
    return _rename_columns(df, [column_mapping.get(name, name) for name in df.columns])


def truncate_column_names(df: DataFrame) -> DataFrame:
    """Truncate names that exceed the database identifier limit, at a UTF-8 character boundary."""
    encoded = (name.encode() for name in df.columns)
    truncated = (
        name[:TRUNCATED_NAME_BYTES] if len(name) > MAX_NAME_BYTES else name
        for name in encoded
    )
    return _rename_columns(df, [name.decode(errors="ignore") for name in truncated])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise `ValueError` on case-insensitive duplicates, which are ambiguous to Spark or a database."""
    counts = Counter(name.lower() for name in names)
    duplicates = sorted(name for name, count in counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"more than one column would be named {', '.join(duplicates)}")


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    require_distinct_names(names)
    return df.toDF(*names)
