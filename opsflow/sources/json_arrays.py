"""Read files that each contain one JSON array in parallel, regardless of formatting.

A task whose split starts mid-file cannot tell whether it is inside a string, or at what nesting
depth. It therefore stores its text in small *blocks* and counts their quotes, brackets and commas.
Cumulative sums of those counts identify the commas that separate top-level elements, and the text
is split at some of them into *chunks*, each a short array that Spark can parse.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    expr,
    isnotnull,
    last,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from opsflow.storage import materialize

# Spark reads thousands of materialized blocks per batch, so they must be small.
BLOCK_BYTES = 16 << 10

_BLOCKS_PER_BATCH = 256
_BLOCK_KEY = ["file", "split", "block_no"]

# Depths are relative to the start of a block, and only its shallowest commas are counted.
_STATS_FIELDS = (
    "end_depth",
    "least_closed_depth",
    "comma_depth",
    "commas",
    "first_comma",
)
_STATS_TYPE = pa.struct({name: pa.int64() for name in _STATS_FIELDS})
_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "block_no": pa.int64(),
        "text": pa.binary(),
        "quotes": pa.int64(),
        "if_outside_string": _STATS_TYPE,
        "if_inside_string": _STATS_TYPE,
    }
)

# A brace is never part of an escape sequence or multi-byte character, so blocks never split those.
_SEPARATOR = b"}"
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL_BYTE = np.array([code in b'"{}[],' for code in range(256)])
_DEPTH_DELTA = np.array([(code in b"{[") - (code in b"}]") for code in range(256)])


def read_array_chunks(
    spark: SparkSession, paths: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per chunk: its `file`, `elements_before` offset and JSON array `content`.

    The JSON is not validated here. A malformed file produces at least one malformed chunk.
    """
    text_df = spark.read.text(
        list(paths), lineSep=_SEPARATOR.decode(), recursiveFileLookup=True
    )
    fragments = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value) AS fragment"
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batch in batched(_blocks(batches, block_bytes), _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(block_batch), _BLOCK_SCHEMA)

    blocks = materialize(
        fragments.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA)), "blocks"
    )
    parts = blocks.join(
        _find_chunk_boundaries(blocks.drop("text")), _BLOCK_KEY, "left"
    ).selectExpr(
        *_BLOCK_KEY,
        """explode(if(
            cut IS NULL,
            map(open_piece, string(text)),
            map(open_piece, string(substr(text, 1, cut)) || ']',
                new_piece, '[' || string(substr(text, cut + 2))))) AS (elements_before, part)""",
    )
    sorted_parts = sort_array(collect_list(struct("split", "block_no", "part")))
    content = array_join(sorted_parts["part"], "").alias("content")
    return parts.groupBy("file", "elements_before").agg(content)


def _find_chunk_boundaries(blocks: DataFrame) -> DataFrame:
    """Find the chunk each block starts in (`open_piece`) and any chunk boundary inside the block.

    `cut` is the offset of the comma after which the next chunk (`new_piece`) starts. A chunk is
    identified by the number of elements before it. The blocks in which the array opens and closes
    are never split, so that an invalid leading or trailing comma is not silently dropped.
    """
    file_window = Window.partitionBy("file").orderBy("split", "block_no")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(column: str) -> Column:
        return zeroifnull(F.sum(column).over(preceding_window))

    block_stats = when(sum_preceding("quotes") % 2 == 0, col("if_outside_string"))
    stats_df = blocks.withColumn(
        "outline", block_stats.otherwise(col("if_inside_string"))
    )
    stats_df = stats_df.select(*_BLOCK_KEY, "outline.*").withColumn(
        "depth", sum_preceding("end_depth")
    )
    stats_df = stats_df.withColumn(
        "commas", expr("if(depth + comma_depth = 1, commas, 0)")
    )
    has_closed = bool_or(expr("(depth + least_closed_depth <= 0) <=> true")).over(
        file_window
    )
    is_boundary = expr("depth > 0 AND commas > 0") & ~has_closed
    return stats_df.withColumn(
        "new_piece", when(is_boundary, sum_preceding("commas") + 1)
    ).select(
        *_BLOCK_KEY,
        zeroifnull(last("new_piece", True).over(preceding_window)).alias("open_piece"),
        when(isnotnull("new_piece"), col("first_comma").cast("int")).alias("cut"),
        "new_piece",
    )


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[dict]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file, split), split_rows in groupby(rows, lambda row: row[:2]):
        blocks = _join_fragments(
            (row[2] for row in split_rows), split == 0, block_bytes
        )
        for block_no, text in enumerate(blocks):
            yield {
                "file": file,
                "split": split,
                "block_no": block_no,
                "text": text,
            } | _counts(text)


def _join_fragments(
    fragments: Iterator[bytes], is_first_split: bool, size: int
) -> Iterator[bytes]:
    """Concatenate fragments into blocks of about `size` bytes, restoring their separators."""
    buffer = bytearray(next(fragments) if is_first_split else b"")
    for fragment in fragments:
        if len(buffer) >= size:
            yield bytes(buffer)
            buffer.clear()
        buffer += _SEPARATOR + fragment
    yield bytes(buffer)


def _counts(text: bytes) -> dict:
    codes = np.frombuffer(_ESCAPE.sub(b"  ", text), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[codes])
    is_quote = codes[offsets] == ord('"')
    after_odd_quotes = np.cumsum(is_quote) % 2 == 1
    return {
        "quotes": is_quote.sum(),
        "if_outside_string": _compute_structure_stats(
            codes, offsets[~after_odd_quotes]
        ),
        "if_inside_string": _compute_structure_stats(codes, offsets[after_odd_quotes]),
    }


def _compute_structure_stats(codes: np.ndarray, offsets: np.ndarray) -> dict:
    """Compute `_STATS_FIELDS` from the `offsets` of brackets and commas outside strings."""
    deltas = _DEPTH_DELTA[codes[offsets]]
    is_comma = codes[offsets] == ord(",")
    depths = np.cumsum(deltas)
    stats = {"end_depth": deltas.sum()}
    if (deltas < 0).any():
        stats["least_closed_depth"] = depths[deltas < 0].min()
    if is_comma.any():
        min_depth = depths[is_comma].min()
        commas = offsets[is_comma & (depths == min_depth)]
        stats |= {
            "comma_depth": min_depth,
            "commas": len(commas),
            "first_comma": commas[0],
        }
    return stats
