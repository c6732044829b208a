import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, desc_nulls_last, last, row_number

from opsflow.operators import ordering
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the keys are null and `mark` is mostly null."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 37) AS key",
        "nullif(pmod(hash(id), 50), 0) AS rank",
        "if(id % 1400 < 2, id, NULL) AS mark",
    )


def test_global_row_number_follows_sort_order(skewed):
    numbered_df = ordering.with_row_number(skewed, [desc("id")], "position")
    assert collect_sorted_rows(numbered_df, "id", "position") == [
        (id_, 3000 - id_) for id_ in range(3000)
    ]


def test_row_number_handles_empty_input(skewed):
    assert (
        collect_sorted_rows(
            ordering.with_row_number(skewed.filter("id < 0"), ["id"], "position")
        )
        == []
    )


def test_group_row_number_matches_window_function(skewed):
    order_by = [desc_nulls_last("rank"), "id"]
    window_row_number = row_number().over(Window.partitionBy("key").orderBy(order_by))
    numbered_df = ordering.with_group_row_number(skewed, ["key"], order_by, "position")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        skewed.withColumn("position", window_row_number)
    )


def test_previous_non_null_propagates_across_all_null_partitions(skewed):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumn(
        "seen", last("mark", ignorenulls=True).over(preceding_window)
    )
    actual_df = ordering.with_previous_non_null(skewed, ["key"], ["id"], "mark", "seen")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
