"""Pack tokenised documents into fixed-length training sequences with little padding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    struct,
)

from opsflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from opsflow.llm.corpus import select_texts
from opsflow.llm.pack_plan import plan_packing
from opsflow.llm.tokens import ID_DTYPE, BroadcastEncoder
from opsflow.operators.ordering import with_row_number
from opsflow.storage import materialize

_PIECE_KEY = ["doc_id", "start"]
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class PackingResult:
    """Materialized `pieces` with their token `ids`, and their `placements` within sequences."""

    pieces: DataFrame
    placements: DataFrame
    window: int

    def layout(self, *extra_cols: Column) -> DataFrame:
        """Return each piece's `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id` and `offset`.

        `extra_cols` may reference `ids`. They are computed before the join to avoid shuffling the ids.
        """
        projected = self.pieces.select(*_PIECE_KEY, "length", *extra_cols, "doc_tokens")
        return projected.join(self.placements, _PIECE_KEY)

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each sequence's `ids`, padded to the window size, and its ordered piece `lengths`."""
        parts = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
            "parts"
        )
        concatenated = aggregate(
            "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        )
        padding = lit(np.array(pad_id, ID_DTYPE).tobytes())
        padded_ids = rpad(concatenated, self.window * ID_DTYPE.itemsize, padding)
        grouped = self.layout(col("ids")).groupBy("sequence_id").agg(parts)
        lengths = col("parts.length").alias("lengths")
        return grouped.select("sequence_id", padded_ids.alias("ids"), lengths)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 4096,
    depth: int = 4,
) -> PackingResult:
    """Tokenise documents, append `eos_id` to each, and pack them into sequences of `window` tokens.

    Only documents longer than the window are split, into full windows plus a remainder. Only the
    histogram of piece lengths is collected to the driver, where `plan_packing` turns it into a
    mapping from piece rank to sequence. Ties in length are broken by id for deterministic results.

    A null or empty text produces just the EOS token. Rows with a null id are dropped, and duplicate
    ids are packed once.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path, eos_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (token_ids, offsets) in encoder.encode(batches):
            yield _split_into_pieces(batch["doc_id"], token_ids, offsets, window)

    pieces = materialize(
        select_texts(docs).mapInArrow(encode_and_split, _PIECE_SCHEMA),
        "pieces",
        compression="zstd",
    )
    return PackingResult(
        pieces,
        _compute_placements(pieces.select(*_PIECE_KEY, "length"), window, depth),
        window,
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // window)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    pieces = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "ids": to_binary_array(lengths_to_offsets(lengths), token_ids),
    }
    return pa.record_batch(pieces)


def _compute_placements(pieces: DataFrame, window: int, depth: int) -> DataFrame:
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_packing(histogram, depth=depth)

    @arrow_udf("long")
    def lookup_sequence_id(ranks: pa.Array) -> pa.Array:
        return pa.array(plan.sequences_of(ranks.to_numpy()))

    ranked = with_row_number(pieces, [desc("length"), *_PIECE_KEY], "rank")
    assigned = ranked.withColumn("sequence_id", lookup_sequence_id(col("rank") - 1))
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("rank"))
    return assigned.select(
        *_PIECE_KEY, "sequence_id", (end_offset - col("length")).alias("offset")
    )
