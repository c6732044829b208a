"""Score texts with language models that are too large to broadcast.

A model is a table of weights by key. The distinct keys required by each text shard are joined to
this table, and the shard is scored against the matching weights. Each task therefore holds only the
weights its texts need, and even a hot key is fetched only once per shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, pmod

from opsflow.llm.arrays import reduce_segments
from opsflow.llm.corpus import (
    count_keys,
    merge_counts,
    compute_shard_count,
    text_slices,
    select_texts,
)
from opsflow.llm.words import Words, split_words
from opsflow.storage import materialize

# Maps keys to weights, returning NaN for keys missing from the model.
WeightLookup = Callable[[np.ndarray], np.ndarray]

# Unigram keys start at this value. Other models use lower keys, so models can share one join.
_END_OF_TEXT = 1 << 62


@dataclass(frozen=True)
class LanguageModel:
    """A weight table and the functions that score texts against it.

    `weights` has `key` and `weight` columns. `keys_of` returns the keys required by a batch of
    texts. `score` returns the batch's output arrays by name, matching the DDL schema in `columns`.
    """

    weights: DataFrame
    columns: str
    keys_of: Callable[[pa.Array], np.ndarray]
    score: Callable[[pa.Array, WeightLookup], dict[str, np.ndarray]]


def score_documents(
    docs: DataFrame, *models: LanguageModel, shard_bytes: int = 32 << 20
) -> DataFrame:
    """Score documents, returning `doc_id` and each model's output columns.

    Pass at most one model of each type. Null texts are scored as empty. Rows with a null `doc_id`
    are dropped, and the rest are deduplicated by `doc_id`. Scores do not depend on `shard_bytes`.
    """
    texts = select_texts(docs)
    key_fns = [model.keys_of for model in models]
    scorers = [model.score for model in models]

    def list_shard_keys(shard: pa.Table) -> pa.Table:
        slices = text_slices(shard["text"])
        key_batches = (
            key_fn(shard["text"][rows]) for rows in slices for key_fn in key_fns
        )
        keys = merge_counts((batch, np.ones_like(batch)) for batch in key_batches)[
            "key"
        ]
        return pa.table({"shard": pa.repeat(shard["shard"][0], len(keys)), "key": keys})

    def score_shard(shard: pa.Table, lookup: pa.Table) -> pa.Table:
        keys = pd.Index(lookup["key"].to_numpy())
        weights = np.append(lookup["weight"], np.nan)
        parts = []
        for rows in text_slices(shard["text"]):
            columns = {"doc_id": shard["doc_id"][rows]}
            for scorer in scorers:
                columns |= scorer(
                    shard["text"][rows], lambda key: weights[keys.get_indexer(key)]
                )
            parts.append(pa.table(columns))
        return pa.concat_tables(parts)

    num_shards = compute_shard_count(texts, shard_bytes)
    sharded = texts.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    sharded = sharded.repartitionById(num_shards, "shard")
    shard_keys = sharded.groupBy("shard").applyInArrow(
        list_shard_keys, "shard int, key long"
    )
    weights = reduce(DataFrame.unionByName, (model.weights for model in models))
    shard_weights = shard_keys.join(weights, "key").repartitionById(num_shards, "shard")
    schema = ", ".join(["doc_id long", *(model.columns for model in models)])
    return (
        sharded.groupBy("shard")
        .cogroup(shard_weights.groupBy("shard"))
        .applyInArrow(score_shard, schema)
    )


def train_unigrams(docs: DataFrame) -> LanguageModel:
    """Train a unigram baseline with add-one smoothing and one pseudocount for unseen tokens.

    Tokens are ASCII-lowercased words plus one end-of-text token per text. Words are identified by
    62-bit hashes. The model outputs `n_tokens`, `n_known` (seen in training), `train_tokens` and
    `base_score`, the log10 probability, which is 0 if the training set is empty.
    """

    def count_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return _token_keys(words), np.append(words.frequencies(), len(texts))

    counts = materialize(count_keys(select_texts(docs), count_tokens), "token-counts")
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    log_denominator = math.log10(total_tokens + vocab_size + 1)

    def score(texts: pa.Array, lookup: WeightLookup) -> dict[str, np.ndarray]:
        words = split_words(texts)
        weights = lookup(_token_keys(words))

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return reduce_segments(values[words.codes], words.offsets) + values[-1]

        return {
            "n_tokens": words.counts + 1,
            "n_known": sum_per_text(~np.isnan(weights)),
            "train_tokens": np.full(len(texts), total_tokens),
            "base_score": sum_per_text(np.nan_to_num(weights) - log_denominator),
        }

    return LanguageModel(
        counts.select("key", log10(col("n") + 1).alias("weight")),
        "n_tokens long, n_known long, train_tokens long, base_score double",
        lambda texts: _token_keys(split_words(texts)),
        score,
    )


def _token_keys(words: Words) -> np.ndarray:
    """Return the key of each vocabulary word, followed by the end-of-text key."""
    return np.append((words.hashes() >> 2).astype(np.int64), 0) | _END_OF_TEXT
