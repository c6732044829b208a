import datetime as dt

import pytest
from pyspark.sql.functions import col

from opsflow.operators import columns, filters, keyed
from tests.support import evaluate, explain_plan, collect_sorted_rows, settings, table


def test_lowercases_renames_and_truncates_column_names(spark):
    df = spark.range(1).selectExpr("1 AS `PID.5`", f"2 AS `{'X' * 61}éé`", "3 AS Other")
    renamed_df = columns.rename_by_map(
        columns.lowercase_columns(df), {"pid.5": "name", "no": "x"}
    )
    assert columns.truncate_column_names(renamed_df).columns == [
        "name",
        "x" * 61,
        "other",
    ]


def test_truncation_raises_on_column_name_collision(spark):
    df = spark.range(1).selectExpr(f"1 AS {'a' * 63}1", f"2 AS {'a' * 63}2")
    with pytest.raises(ValueError, match="more than one column"):
        columns.truncate_column_names(df)


def test_union_by_name_includes_columns_from_all_inputs(spark):
    union_df = columns.union_by_name(
        [table(spark, "a int", [(1,)]), table(spark, "b int", [(2,)])]
    )
    assert collect_sorted_rows(union_df) == [(None, 2), (1, None)]


def test_value_and_pattern_filters_handle_nulls_differently(spark):
    words = ["laptop", "Top", ".x", "ax", None]
    df = table(spark, "word string", [(w,) for w in words])
    word_col = col("word")

    def collect_words(filtered_df):
        return {value for (value,) in collect_sorted_rows(filtered_df)}

    assert collect_words(filters.keep_values(df, word_col, ["Top"])) == {"Top"}
    assert collect_words(filters.keep_values(df, word_col, [])) == set()
    assert collect_words(filters.drop_values(df, word_col, words[:3])) == {"ax", None}
    assert collect_words(
        filters.drop_patterns(df, word_col, ["top"], starting_with=["."])
    ) == {"Top", "ax"}


def test_date_window_is_half_open_and_spans_thirty_days(spark):
    days = [
        dt.date(2023, 8, 31),
        dt.date(2023, 9, 1),
        dt.date(2023, 9, 30),
        dt.date(2023, 10, 1),
    ]
    in_window = evaluate(
        spark, lambda day: filters.in_date_window(day, "2023-09-01"), days, "date"
    )
    assert in_window == [False, True, True, False]


def test_upsert_delete_and_exists_by_key(spark):
    current_df = table(spark, "key string, version int", [("a", 1), ("b", 1)])
    changes_df = table(
        spark, "key string, version int", [("b", None), ("b", 2), ("c", None)]
    )
    latest_df = keyed.last_per_key(changes_df, ["key"], ["version"])
    assert collect_sorted_rows(keyed.upsert(current_df, latest_df, "key")) == [
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]
    assert collect_sorted_rows(keyed.delete(current_df, changes_df, "key")) == [
        ("a", 1)
    ]
    flagged_df = keyed.with_key_exists(current_df, changes_df, "key", "changed")
    assert collect_sorted_rows(flagged_df) == [("a", 1, False), ("b", 1, True)]


def test_join_with_aggregate_splits_skewed_partition(spark):
    ids_df = spark.range(0, 60_000, 1, 12)
    skewed_df = ids_df.selectExpr("if(id % 2 = 0, 0, id) AS key", "md5(string(id))")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = keyed.skew_aware_join(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explain_plan(joined_df)
