"""Test that threshold-based selection returns the same rows as a full sort."""

from pyspark.sql.functions import xxhash64

from opsflow.llm.sampling import sample_by_hash, most_frequent_keys
from tests.support import collect_sorted_rows


def test_sample_returns_distinct_rows_with_smallest_hashes(spark):
    duplicated_df = spark.range(100_000).selectExpr("id % 5000 AS id")
    expected_df = spark.range(5000).orderBy(xxhash64("id")).limit(70)
    assert collect_sorted_rows(
        sample_by_hash(duplicated_df, ["id"], 70)
    ) == collect_sorted_rows(expected_df)


def test_most_frequent_keys_breaks_ties_by_smallest_key(spark):
    counts_df = spark.range(9).selectExpr("id AS key", "id div 3 AS n")
    assert most_frequent_keys(counts_df, 4) == [6, 7, 8, 3]
    assert most_frequent_keys(counts_df.limit(0), 4) == []
