"""Key-based joins, deduplication, upserts and deletes. Inputs are never modified in place."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` that was aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. An aggregate is already partitioned by its key and would not be
    shuffled again, so it is rebalanced first. Spark broadcasts it if it turns out to be small.
    """
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame whose rows are expensive to process.

    Without an explicit partition count, AQE would coalesce them into one task based on size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by `order_by` ascending with nulls first."""
    return _one_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by` ascending with nulls first."""
    return _one_per_key(df, keys, order_by, min_by)


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Insert rows with new keys and fully replace rows with existing keys. Keys must be unique."""
    return delete(target_df, updates_df, key).unionByName(
        updates_df.select(*target_df.columns)
    )


def delete(target_df: DataFrame, deletes_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `target_df` whose key is not in `deletes_df`."""
    return target_df.join(deletes_df.select(key), key, "left_anti").select(
        *target_df.columns
    )


def with_key_exists(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], output_col: str
) -> DataFrame:
    """Flag rows whose key is in `lookup_df`, which may have duplicates. Null keys never match."""
    keys = [on] if isinstance(on, str) else list(on)
    keys_df = lookup_df.select(*keys).distinct().withColumn(output_col, lit(True))
    return skew_aware_join(df, keys_df, keys).select(
        *df.columns, col(output_col).isNotNull().alias(output_col)
    )


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_by)).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*").select(*df.columns)
