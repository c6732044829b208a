"""Bounded sampling and top-k selection for tables of any size.

A plain `orderBy(...).limit(k)` sends k rows from every partition to a single task. These functions
compute a threshold and filter on it first, so only about k rows in total are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, desc, xxhash64


def sample_by_hash(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return up to `size` distinct rows with the smallest hashes of `keys`, ordered by hash."""
    key_hash = xxhash64(*keys)
    fraction = (2 * size + 100) / max(
        df.agg(approx_count_distinct(key_hash)).first()[0], 1
    )
    return (
        df.filter(key_hash <= (fraction - 0.5) * 2.0**64)
        .distinct()
        .orderBy(key_hash, *keys)
        .limit(size)
    )


def most_frequent_keys(counts: DataFrame, size: int) -> list:
    """Return the top `size` keys by `n` from a materialized table, breaking ties by smallest key."""
    cumulative_keys, min_count = 0, 0
    # Safe to collect: counts that sum to t have fewer than sqrt(2t) distinct values.
    for min_count, num_keys in sorted(
        counts.groupBy("n").count().collect(), reverse=True
    ):
        cumulative_keys += num_keys
        if cumulative_keys >= size:
            break
    ranked = counts.filter(col("n") >= min_count).orderBy(desc("n"), "key")
    return ranked.limit(size).toArrow()["key"].to_pylist()
