"""Read and write token ids as grammar-compressed files, sorted by document id.

Each output directory contains two Parquet tables:

- `shards` has one row per shard of consecutive documents: its partition id (`part`), its token
  offset within that partition (`part_offset`), its `doc_ids` and their end offsets (`doc_ends`),
  and its `Grammar` arrays as little-endian binary.
- `parts` holds each partition's starting token offset in the corpus. It is written last, so it
  also serves as the completion marker.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from opsflow.llm.arrays import to_binary_array
from opsflow.llm.corpus import compute_shard_count, select_texts
from opsflow.llm.grammar import Grammar, compress, symbol_dtype
from opsflow.llm.tokens import ID_DTYPE, BroadcastEncoder

_SHARD_SCHEMA = """
    first_doc_id long, last_doc_id long, part_offset long, n_tokens long,
    doc_ids array<long>, doc_ends array<long>,
    alphabet binary, left binary, right binary, lengths binary, sequence binary"""
_PART_SCHEMA = "part int, part_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_PART_BYTES = 32 << 20
# Each shard is a large row, so use small row groups to limit the size of read batches.
_WRITER_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
    "compression": "uncompressed",
}
_INT64_INFO = np.iinfo(np.int64)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 1 << 20,
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to a new directory.

    Each shard compresses about `shard_bytes` of text with one grammar; a longer document gets its
    own shard. Null or empty text is encoded as just `end_id`. Rows with a null id are dropped and
    the rest are deduplicated by id. Empty input produces a readable, empty dataset.
    """
    spark = docs_df.sparkSession
    texts_df = select_texts(docs_df)
    encoder = BroadcastEncoder(spark, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_offset = 0
        for batch, (token_ids, offsets) in encoder.encode(batches, shard_bytes):
            yield _encode_shard(
                batch["doc_id"].to_numpy(),
                offsets[1:],
                compress(token_ids),
                part_offset,
            )
            part_offset += len(token_ids)

    partitioned_df = texts_df.repartitionByRange(
        compute_shard_count(texts_df, _PART_BYTES), "doc_id"
    )
    shards_df = partitioned_df.sortWithinPartitions("doc_id").mapInArrow(
        encode_partition, _SHARD_SCHEMA
    )
    writer = shards_df.withColumn("part", spark_partition_id()).write
    writer.options(**_WRITER_OPTIONS).parquet(f"{path}/shards")

    token_counts = dict(
        sorted(_read_shards(spark, path).groupBy("part").sum("n_tokens").collect())
    )
    part_starts = list(accumulate(token_counts.values(), initial=0))[:-1]
    parts_table = pa.table({"part": list(token_counts), "part_start": part_starts})
    spark.createDataFrame(parts_table, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    first_doc_id: int = _INT64_INFO.min,
    last_doc_id: int = _INT64_INFO.max,
) -> DataFrame:
    """Read each document's corpus offset (`start`), `n_tokens`, and token `ids` as uint32 binary.

    Given an inclusive id range, skip shards outside it and decompress only the matching documents.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield _decode_documents(shard.as_py(), first_doc_id, last_doc_id)

    overlaps_range = (col("last_doc_id") >= first_doc_id) & (
        col("first_doc_id") <= last_doc_id
    )
    parts_df = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    return (
        _read_shards(spark, path)
        .filter(overlaps_range)
        .join(parts_df, "part")
        .mapInArrow(decode_partition, _DOCUMENT_SCHEMA)
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _encode_shard(
    doc_ids: np.ndarray, doc_ends: np.ndarray, grammar: Grammar, part_offset: int
) -> pa.RecordBatch:
    shard = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "part_offset": part_offset,
        "n_tokens": doc_ends[-1],
        "doc_ids": doc_ids,
        "doc_ends": doc_ends,
        "alphabet": grammar.alphabet.astype(ID_DTYPE).tobytes(),
        "left": grammar.left.tobytes(),
        "right": grammar.right.tobytes(),
        "lengths": grammar.lengths.astype(ID_DTYPE).tobytes(),
        "sequence": grammar.sequence.tobytes(),
    }
    return pa.RecordBatch.from_pylist([shard])


def _decode_documents(
    shard: dict, first_doc_id: int, last_doc_id: int
) -> pa.RecordBatch:
    alphabet, lengths = (
        np.frombuffer(shard[name], ID_DTYPE) for name in ("alphabet", "lengths")
    )
    dtype = symbol_dtype(len(alphabet) + len(lengths))
    left, right, sequence = (
        np.frombuffer(shard[name], dtype) for name in ("left", "right", "sequence")
    )
    doc_ids = np.array(shard["doc_ids"])
    start = doc_ids.searchsorted(first_doc_id)
    end = doc_ids.searchsorted(last_doc_id, "right")
    offsets = np.array([0, *shard["doc_ends"]])[start : max(start, end) + 1]
    token_ids = Grammar(alphabet, left, right, lengths, sequence).expand(
        offsets[0], offsets[-1]
    )
    documents = {
        "doc_id": doc_ids[start:end],
        "start": shard["part_start"] + shard["part_offset"] + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": to_binary_array(offsets - offsets[0], token_ids),
    }
    return pa.record_batch(documents)
