"""A pretrained byte-level language model using prediction by partial matching (PPM).

See Cleary and Witten, "Data compression using adaptive coding and partial string matching". A byte
is predicted from the longest context in which it was observed. Each longer context observed without
that byte contributes an escape probability, estimated with Howard's method D, and excludes its own
symbols from the lower-order contexts.

The context trie is stored as a table. A node's key is its bytes prefixed with a 1 and read as an
integer, so its parent is `key >> 8`. A context's symbols are a subset of those of its backoff
context, so exclusion can be precomputed and included in the escape weight, stored under `-key`.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log10,
    sequence,
    shiftright,
)

from opsflow.llm.arrays import distinct, lengths_to_offsets, reduce_segments
from opsflow.llm.corpus import count_keys, select_texts
from opsflow.llm.scoring import LanguageModel, WeightLookup
from opsflow.llm.words import encode_utf8
from opsflow.storage import materialize

MAX_ORDER = 6

# Start-of-text padding and the end-of-text symbol. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 255


def train_ppm(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a PPM model with contexts of up to `order` bytes. See `build_ppm_model`.

    Null texts are treated as empty, and rows are deduplicated by `doc_id`.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")

    def count_leaves(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_compute_leaf_keys(texts, order)[0], return_counts=True)

    leaves = count_keys(select_texts(docs), count_leaves)
    exploded = leaves.withColumn("depth", explode(sequence(lit(1), lit(order + 1))))
    nodes = exploded.groupBy(
        _truncate_key_column("key", col("depth")).alias("key"), "depth"
    )
    nodes = materialize(nodes.agg((2 * F.sum("n") - 1).alias("share")), "trie-counts")
    return build_ppm_model(materialize(_compute_weights(nodes), "trie"), order)


def build_ppm_model(weights: DataFrame, order: int) -> LanguageModel:
    """Build a PPM model from newly trained or previously saved `weights`.

    The model outputs `score`, the log10 probability of a text's bytes and end-of-text symbol, and
    `bits_per_byte`, the mean code length with that symbol counted as a byte. An untrained model
    assigns equal probability to all symbols.
    """

    def get_required_keys(texts: pa.Array) -> np.ndarray:
        nodes = _compute_leaf_keys(texts, order)[0]
        keys = []
        for depth in range(order + 1, 0, -1):
            nodes = distinct(_truncate_keys(nodes, depth))
            keys += [nodes, -distinct(nodes >> 8)]
        return np.concatenate(keys)

    def score(texts: pa.Array, lookup: WeightLookup) -> dict[str, np.ndarray]:
        leaves, offsets = _compute_leaf_keys(texts, order)
        encoded = pa.array(leaves).dictionary_encode()
        log_probs = _log_probabilities(encoded.dictionary.to_numpy(), order, lookup)
        scores = reduce_segments(log_probs[encoded.indices.to_numpy()], offsets)
        return {
            "score": scores,
            "bits_per_byte": -scores / math.log10(2) / np.diff(offsets),
        }

    return LanguageModel(
        weights, "score double, bits_per_byte double", get_required_keys, score
    )


def load_ppm(spark: SparkSession, path: str) -> LanguageModel:
    """Load a PPM model from Parquet weights, inferring its order from the largest key."""
    weights = spark.read.parquet(path)
    max_key = weights.agg(F.max("key")).first()[0]
    return build_ppm_model(weights, max_key.bit_length() // 8 - 1 if max_key else 0)


def _compute_weights(nodes: DataFrame) -> DataFrame:
    """Compute log10 symbol and escape weights using method D.

    A symbol seen n times gets a count of 2n - 1, and the escape gets 1 per distinct symbol.
    """
    nodes = nodes.withColumns(
        {
            "context": shiftright("key", 8),
            "shorter": _truncate_key_column("key", col("depth") - 1),
        }
    )
    backoff_nodes = nodes.selectExpr("key AS shorter", "share AS shorter_share")
    contexts = (
        nodes.join(backoff_nodes, "shorter", "left")
        .groupBy("context", shiftright("shorter", 8).alias("fallback"))
        .agg(
            count("*").alias("escapes"),
            F.sum(col("share") + 1).alias("total"),
            F.sum(coalesce("shorter_share", lit(1))).alias("excluded"),
        )
    )
    contexts = materialize(contexts, "trie-contexts")
    backoff_contexts = contexts.selectExpr(
        "context AS fallback", "total AS fallback_total"
    )
    backoff_total = coalesce("fallback_total", lit(_ALPHABET_SIZE))
    remaining_total = greatest(backoff_total - col("excluded"), lit(1))
    escape_factor = col("escapes") / col("total") * backoff_total / remaining_total
    escapes = contexts.join(backoff_contexts, "fallback", "left")
    symbols = nodes.join(contexts, "context").selectExpr(
        "key", "log10(share / total) AS weight"
    )
    return symbols.union(escapes.select(-col("context"), log10(escape_factor)))


def _log_probabilities(
    leaves: np.ndarray, order: int, lookup: WeightLookup
) -> np.ndarray:
    """Compute each leaf's log10 probability, backing off until a context predicts its last byte."""
    log_probs = np.zeros(len(leaves))
    pending = np.arange(len(leaves))
    for depth in range(order + 1, 0, -1):
        nodes = _truncate_keys(leaves[pending], depth)
        weights = lookup(nodes)
        is_unseen = np.isnan(weights)
        weights[is_unseen] = np.nan_to_num(lookup(-(nodes[is_unseen] >> 8)))
        log_probs[pending] += weights
        pending = pending[is_unseen]
    log_probs[pending] -= math.log10(_ALPHABET_SIZE)
    return log_probs


def _compute_leaf_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-context key of every symbol, and each text's offsets into those keys."""
    encoded = encode_utf8(texts)
    data = np.frombuffer(
        b"".join(_START * order + text + _END for text in encoded), np.uint8
    )
    # Sliding 8-byte windows, one ending at each byte, read as big-endian integers.
    windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 0)), strides=1).astype(
        np.int64
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    padding_indices = (offsets[:-1] + order * np.arange(len(encoded)))[
        :, None
    ] + np.arange(order)
    return (
        _truncate_keys(np.delete(windows, padding_indices.ravel()), order + 1),
        offsets,
    )


def _truncate_keys(keys: np.ndarray, depth: int) -> np.ndarray:
    """Truncate each key to its last `depth` bytes, prefixed with a 1."""
    leading_bit = 1 << 8 * depth
    return keys & (leading_bit - 1) | leading_bit


def _truncate_key_column(key_col: str, depth: Column) -> Column:
    """Truncate a Spark key column in the same way as `_truncate_keys`."""
    leading_bit = call_function("shiftleft", lit(1).cast("long"), 8 * depth)
    return col(key_col).bitwiseAND(leading_bit - 1).bitwiseOR(leading_bit)
