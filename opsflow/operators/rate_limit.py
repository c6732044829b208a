"""A sliding-window rate limit, replayed over a table of requests.

A request is admitted if the number of its key's *admitted* requests less than one window old is
below its limit. Each decision depends on earlier ones, so a window function cannot express this.

To avoid processing a hot key in a single task, requests are range-partitioned by key and time,
and all partitions are evaluated in parallel. A partition whose first key started in an earlier
partition needs that key's recent admission timestamps as its initial state. A lightweight pre-pass
computes this state. It reads only the timestamps and limits since the key's last unthrottled
window, and skips ahead whenever the window is at capacity.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from opsflow.functions.times import MICROS_PER_SECOND
from opsflow.storage import checkpoint

Batches = Iterator[pa.RecordBatch]

_CHUNK_SCHEMA = "key string, slice int, leg int, times array<bigint>, limits array<int>"
_CHUNK_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.list_(pa.int64()),
    pa.list_(pa.int32()),
)
_CARRYOVER_SCHEMA = "slice int, times array<bigint>"
_CARRYOVER_TYPES = (pa.int32(), pa.list_(pa.int64()))
_REQUESTS_PER_CHUNK = 10_000
_PARTITION_START_MARKER = -1


def apply_rate_limit(requests_df: DataFrame, window_seconds: int) -> DataFrame:
    """Rate-limit requests with `key`, a unique `request_id`, `requested_at` and `max_requests`.

    Requests are processed by time, then ID, and null is treated as a regular key. Adds the
    `recent_admitted` count preceding each request and an `admitted` flag.
    """
    window = window_seconds * MICROS_PER_SECOND
    order_by = ("key", "time", "request_id")
    prepared_df = requests_df.selectExpr(
        "key",
        "request_id",
        "unix_micros(requested_at) AS time",
        "int(max_requests) AS max_requests",
    )
    sorted_df = prepared_df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    partitioned_df = checkpoint(sorted_df.withColumn("slice", spark_partition_id()))

    chunks_df = partitioned_df.mapInArrow(
        partial(_emit_boundary_chunks, window), _CHUNK_SCHEMA
    )
    sorted_chunks_df = chunks_df.repartition("key").sortWithinPartitions(
        "key", "slice", "leg"
    )
    # Collects at most one row per partition, each with at most `max_requests` timestamps.
    carried = dict(
        sorted_chunks_df.mapInArrow(
            partial(_propagate_state, window), _CARRYOVER_SCHEMA
        ).collect()
    )

    output_schema = partitioned_df.withColumn(
        "recent_admitted", lit(None).cast("int")
    ).schema
    return partitioned_df.mapInArrow(
        partial(_rate_limit_partition, window, carried), output_schema
    ).selectExpr(
        "key",
        "request_id",
        "timestamp_micros(time) AS requested_at",
        "max_requests",
        "recent_admitted",
        "recent_admitted < max_requests AS admitted",
    )


def _decide(admitted_times: deque[int], time: int, limit: int, window: int) -> int:
    """Evict expired timestamps, admit if under `limit`, and return the pre-admission count."""
    while admitted_times and admitted_times[0] <= time - window:
        admitted_times.popleft()
    admitted_count = len(admitted_times)
    if admitted_count < limit:
        admitted_times.append(time)
    return admitted_count


def _rate_limit_partition(
    window: int, carried: dict[int, list[int]], batches: Batches
) -> Batches:
    current_key = admitted_times = None
    for batch in batches:
        if admitted_times is None:
            current_key = batch["key"][0].as_py()
            admitted_times = deque(carried.get(batch["slice"][0].as_py(), ()))
        counts = []
        columns = (
            batch[name].to_numpy(False).tolist()
            for name in ("key", "time", "max_requests")
        )
        for key, time, limit in zip(*columns):
            if key != current_key:
                current_key, admitted_times = key, deque()
            counts.append(_decide(admitted_times, time, limit, window))
        yield batch.append_column("recent_admitted", pa.array(counts, pa.int32()))


def _emit_boundary_chunks(window: int, batches: Batches) -> Batches:
    """Emit a partition start marker and the requests that determine its last key's final state."""
    key, partition_id, last_key_batches = None, None, []
    for batch in batches:
        if partition_id is None:
            partition_id = batch["slice"][0].as_py()
            yield _single_row_batch(
                _CHUNK_TYPES,
                batch["key"][0].as_py(),
                partition_id,
                _PARTITION_START_MARKER,
                [],
                [],
            )
        if batch["key"][-1].as_py() != key:
            key, last_key_batches = batch["key"][-1].as_py(), []
        key_mask = (
            pc.is_null(batch["key"]) if key is None else pc.equal(batch["key"], key)
        )
        last_key_batches.append(batch.select(["time", "max_requests"]).filter(key_mask))
    if last_key_batches:
        times, limits = (
            column.to_numpy()
            for column in pa.Table.from_batches(last_key_batches).columns
        )
        chunk_starts = range(
            _find_last_unthrottled_window(times, limits, window),
            len(times),
            _REQUESTS_PER_CHUNK,
        )
        for chunk_index, start in enumerate(chunk_starts):
            chunk = slice(start, start + _REQUESTS_PER_CHUNK)
            yield _single_row_batch(
                _CHUNK_TYPES,
                key,
                partition_id,
                chunk_index,
                times[chunk],
                limits[chunk],
            )


def _find_last_unthrottled_window(
    times: np.ndarray, limits: np.ndarray, window: int
) -> int:
    """Return the start index of the last window fully admitted under any prior state, or 0."""
    window_counts = np.arange(len(times)) - np.searchsorted(
        times, times - window, side="right"
    )
    may_be_throttled = (window_counts >= limits) | (times < times[0] + window)
    boundary_times = np.append(times[may_be_throttled], times[-1])
    unthrottled_ends = boundary_times[1:][np.diff(boundary_times) >= window]
    return (
        int(np.searchsorted(times, unthrottled_ends[-1] - window, "right"))
        if len(unthrottled_ends)
        else 0
    )


def _propagate_state(window: int, batches: Batches) -> Batches:
    """Replay each key's chunks and emit its admission timestamps at each partition start."""
    current_key, admitted_times = None, deque()
    for batch in batches:
        for key, partition_id, chunk_index, times, limits in zip(*batch.columns):
            if key.as_py() != current_key:
                current_key, admitted_times = key.as_py(), deque()
            if chunk_index.as_py() != _PARTITION_START_MARKER:
                _replay_chunk(
                    admitted_times,
                    times.values.to_numpy().data,
                    limits.values.to_numpy(),
                    window,
                )
            elif admitted_times:
                yield _single_row_batch(
                    _CARRYOVER_TYPES, partition_id.as_py(), list(admitted_times)
                )


def _replay_chunk(
    admitted_times: deque[int], times: memoryview, limits: np.ndarray, window: int
) -> None:
    index, max_limit = 0, int(limits.max(initial=1))
    while index < len(times):
        _decide(admitted_times, times[index], int(limits[index]), window)
        index += 1
        if len(admitted_times) >= max_limit:
            index = bisect_left(times, admitted_times[0] + window, index)


def _single_row_batch(
    types: tuple[pa.DataType, ...], *values: object
) -> pa.RecordBatch:
    columns = [pa.array([value], data_type) for value, data_type in zip(values, types)]
    return pa.RecordBatch.from_arrays(
        columns, [str(index) for index in range(len(columns))]
    )
