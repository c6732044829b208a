"""Window functions for groups that may be too large for one task.

A standard window sends all rows of a group to one task. Here the rows are split into range
partitions of roughly equal size instead, so a skewed group spans many of them. The window runs
within each partition, and the group's carryover from preceding partitions is joined afterwards.
Only a partition's first group can start earlier, so each partition has at most one carryover row.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from opsflow.storage import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"
_PLACE = "_place"
_CARRIED = "_carried"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1, in the given order."""
    partitioned_df = _range_partition(df, order_by)
    row_counts = dict(partitioned_df.groupBy(_SLICE).count().collect())
    cumulative_counts = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        )
    )
    offsets = split(lit(",".join(map(str, [0, *cumulative_counts]))), ",").cast(
        "array<bigint>"
    )
    row_number = get(offsets, _SLICE) + col(_PLACE) + 1
    return partitioned_df.withColumn(output_col, row_number).drop(_SLICE, _PLACE)


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in the given order, like `row_number`."""
    partitioned_df = _range_partition(df, [*keys, *order_by])
    counts_df = partitioned_df.groupBy(_SLICE, *keys).count()
    carryover_df = counts_df.withColumn(
        _CARRIED, F.sum("count").over(_preceding_partitions_window(keys))
    )
    numbered_df = partitioned_df.withColumn(
        output_col, F.row_number().over(_partition_window(keys))
    )
    row_number = col(output_col) + coalesce(_CARRIED, lit(0))
    return _join_carryover(numbered_df, carryover_df, keys).select(
        *df.columns, row_number.alias(output_col)
    )


def with_previous_non_null(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the last non-null value of `value_col` among the preceding rows in each group."""
    partitioned_df = _range_partition(df, [*keys, *order_by])
    last_non_null = max_by(value_col, when(col(value_col).isNotNull(), col(_PLACE)))
    last_values_df = partitioned_df.groupBy(_SLICE, *keys).agg(
        last_non_null.alias(value_col)
    )
    carryover_df = last_values_df.withColumn(
        _CARRIED, last(value_col, True).over(_preceding_partitions_window(keys))
    )
    preceding_rows_window = _partition_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    filled_df = partitioned_df.withColumn(
        output_col, last(value_col, True).over(preceding_rows_window)
    )
    previous_value = coalesce(output_col, _CARRIED)
    return _join_carryover(filled_df, carryover_df, keys).select(
        *df.columns, previous_value.alias(output_col)
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    # Range bounds are resampled on every evaluation, so materialize to keep partitions stable.
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns({_SLICE: spark_partition_id(), _PLACE: row_index}), "sort"
    )


def _partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_SLICE, *keys).orderBy(_PLACE)


def _preceding_partitions_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_carryover(
    partitioned_df: DataFrame, carryover_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_key = struct(_SLICE, *keys).alias("_group")
    lookup_df = carryover_df.filter(col(_CARRIED).isNotNull()).select(
        join_key, _CARRIED
    )
    return partitioned_df.select("*", join_key).join(
        broadcast(lookup_df), "_group", "left"
    )
