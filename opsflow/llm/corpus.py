"""Shared Spark helpers for the text operators: deduplication, sharding and key counting."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from opsflow.llm.arrays import bounded_slices
from opsflow.storage import materialize

KeyCounter = Callable[[pa.Array], tuple[np.ndarray | pa.Array, np.ndarray]]

# Bytes of text a task processes at a time, so memory use does not depend on Spark's batch size.
BATCH_BYTES = 500_000

# Broadcast up to this many ids. Larger sets fall back to a shuffle join.
_MAX_BROADCAST_IDS = 1_000_000
_MAX_UNMERGED_COUNTS = 1_000_000


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per `doc_id`, choosing the text that sorts last. Drop rows with a null id.

    Duplicates are rare, so only the ids are shuffled to detect them. Full rows are then shuffled
    only for the duplicate ids.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    row = struct("*")
    columns = [row.alias("row"), struct("text", xxhash64(to_json(row))).alias("rank")]
    groups = (
        filter_by_ids(docs, duplicate_ids, "semi")
        .select("doc_id", *columns)
        .groupBy("doc_id")
    )
    deduped = groups.agg(max_by("row", "rank").alias("row")).select("row.*")
    return filter_by_ids(docs, duplicate_ids, "anti").union(
        materialize(deduped, "chosen-rows")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with `doc_id` cast to long and null `text` replaced by ''."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )


def compute_shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Return a shard count that uses all cores and limits shards to about `shard_bytes` of text."""
    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(size / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `doc_id`, broadcasting small id sets to avoid shuffling `df`.

    `ids` is counted before the join, so it should be materialised.
    """
    ids = ids.select("doc_id")
    right = broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids
    join_condition = col("rows.doc_id") == col("ids.doc_id")
    return df.alias("rows").join(right.alias("ids"), join_condition, how)


def text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most `max_bytes` of text. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by text size using `text_slices`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def count_keys(
    texts: DataFrame, counter: KeyCounter, key_type: str = "long"
) -> DataFrame:
    """Apply `counter` to each batch of texts and return the total count `n` per `key`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (counter(chunk["text"]) for chunk in split_batches([batch]))
            yield from merge_counts(counts).to_batches()

    partial_counts = texts.select("text").mapInArrow(
        count_partition, f"key {key_type}, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def merge_counts(
    counts: Iterable[tuple[np.ndarray | pa.Array, np.ndarray]],
) -> pa.Table:
    """Sum partial counts into a total `n` per `key`, merging incrementally to bound memory."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    tables = []
    for keys, n in counts:
        tables.append(pa.table({"key": keys, "n": n}))
        if sum(map(len, tables[1:])) > _MAX_UNMERGED_COUNTS:
            tables = [sum_by_key(tables)]
    return sum_by_key(tables)
