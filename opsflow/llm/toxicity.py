"""A toxicity classifier using mean-pooled subword embeddings and a linear softmax layer.

See Joulin et al., "Bag of tricks for efficient text classification". Each word is a bag of
character n-grams, so an unseen misspelling still shares most of the original word's embeddings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from opsflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    splitmix64,
)
from opsflow.llm.corpus import text_slices, select_texts
from opsflow.llm.sampling import sample_by_hash
from opsflow.llm.words import NOT_ALPHANUMERIC, split_words
from opsflow.storage import materialize

NGRAM_SIZES = (3, 4, 5, 6)
NUM_BUCKETS = 1 << 21

# Smooth averages with this many zero vectors so that one word cannot dominate a very short text.
_PRIOR_WORDS = 50
# Initial log odds in favour of the non-toxic class, so a text needs evidence to be flagged.
_NON_TOXIC_PRIOR = 8.0
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.95


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for single-process training on up to `sample_bytes` of untruncated labelled texts.

    Each class gets half the byte budget and at most `sample_documents` texts, sampled by id hash.
    `sparsity` is a group-lasso penalty that keeps the embeddings of uninformative subwords at zero.
    """

    sample_bytes: int = 16 << 20
    sample_documents: int = 50_000
    dimensions: int = 8
    epochs: int = 120
    learning_rate: float = 0.5
    sparsity: float = 2e-5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: `embeddings` for the active subword `buckets`, softmax `weights` and `bias`."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return each bucket's contribution to the toxicity log odds, and an empty text's log odds.

        Pooling and the output layer are both linear, so embeddings can be projected before pooling.
        """
        bucket_log_odds = np.zeros(NUM_BUCKETS, np.float32)
        bucket_log_odds[self.buckets] = self.embeddings @ (
            self.weights[1] - self.weights[0]
        )
        return bucket_log_odds, float(self.bias[1] - self.bias[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as the Parquet tables `embeddings` and `softmax`."""
        tables = {
            "embeddings": {
                "bucket": self.buckets,
                "vector": _matrix_to_list_array(self.embeddings),
            },
            "softmax": {
                "label": [0, 1],
                "vector": _matrix_to_list_array(self.weights),
                "bias": self.bias,
            },
        }
        for name, columns in tables.items():
            spark.createDataFrame(pa.table(columns)).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model, collecting at most `NUM_BUCKETS` embedding rows to the driver."""
        softmax = spark.read.parquet(f"{path}/softmax").toArrow().sort_by("label")
        embeddings = (
            spark.read.parquet(f"{path}/embeddings").toArrow().sort_by("bucket")
        )
        weights = pc.list_flatten(softmax["vector"]).to_numpy().reshape(2, -1)
        vectors = (
            pc.list_flatten(embeddings["vector"])
            .to_numpy()
            .reshape(-1, weights.shape[1])
        )
        return cls(
            embeddings["bucket"].to_numpy(),
            vectors,
            weights,
            softmax["bias"].to_numpy(),
        )


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a sample of the documents whose `toxic` label in `labels_df` is 0 or 1.

    Other labels, including null, are ignored, and conflicting labels for a document resolve to 1.
    With no labelled data, the model classifies every text as non-toxic.
    """
    valid_labels_df = labels_df.filter(col("toxic").cast("int").isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    texts_df = select_texts(docs_df)
    sizes_df = texts_df.select("doc_id", octet_length("text").alias("size")).join(
        doc_labels_df, "doc_id"
    )
    bytes_per_class = config.sample_bytes // 2
    sizes_df = materialize(sizes_df.filter(col("size") <= bytes_per_class), "labelled")
    class_samples = []
    for label in (0, 1):
        class_df = sizes_df.filter(col("toxic") == label)
        candidates = sample_by_hash(
            class_df, ["doc_id"], config.sample_documents
        ).toArrow()
        class_samples.append(
            candidates.filter(
                np.cumsum(candidates["size"].to_numpy()) <= bytes_per_class
            )
        )
    sample_ids_df = docs_df.sparkSession.createDataFrame(
        pa.concat_tables(class_samples).combine_chunks(), sizes_df.schema
    )
    sample = (
        texts_df.join(broadcast(sample_ids_df), "doc_id").toArrow().sort_by("doc_id")
    )
    return fit(sample["text"], sample["toxic"].to_numpy(), config)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's toxicity probability as `score`, based only on its full text.

    Null and empty texts are scored from the bias alone. Rows with a null id are dropped and the rest
    are deduplicated by id. The model is broadcast as one value per bucket; no text is shuffled.
    """
    broadcast_log_odds = docs_df.sparkSession.sparkContext.broadcast(model.log_odds())

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        bucket_log_odds, bias = broadcast_log_odds.value
        bags = (_BagOfWords(texts[row_slice]) for row_slice in text_slices(texts))
        return pa.array(
            _sigmoid(
                np.concatenate([bag.average(bucket_log_odds) for bag in bags]) + bias
            )
        )

    return select_texts(docs_df).select("doc_id", score("text").alias("score"))


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with full-batch Adam on cross-entropy loss."""
    bags = _BagOfWords(texts)
    is_used = np.bincount(bags.subwords, minlength=NUM_BUCKETS) > 0
    buckets, bags.subwords = (
        np.flatnonzero(is_used),
        (np.cumsum(is_used) - 1)[bags.subwords],
    )
    embeddings = np.zeros((len(buckets), config.dimensions), np.float32)
    weights = np.random.default_rng(config.seed).normal(size=(2, config.dimensions))
    weights, bias = weights.astype(np.float32), np.array(
        [[_NON_TOXIC_PRIOR, 0]], np.float32
    )
    embedding_optimizer = _Adam(embeddings, config.learning_rate, config.sparsity)
    weight_optimizer, bias_optimizer = (
        _Adam(param, config.learning_rate / 20) for param in (weights, bias)
    )
    for _ in range(config.epochs if len(labels) else 0):
        # With two classes, the softmax depends only on the difference between their logits.
        weight_diff = weights[1] - weights[0]
        probabilities = _sigmoid(
            bags.average(embeddings @ weight_diff) + bias[0, 1] - bias[0, 0]
        )
        logit_grads = (probabilities - labels) / len(labels)
        bucket_grads = bags.spread(logit_grads, len(buckets)).astype(np.float32)
        weight_optimizer.step(np.outer([-1, 1], bucket_grads @ embeddings))
        embedding_optimizer.step(np.outer(bucket_grads, weight_diff))
        bias_optimizer.step(np.array([[-1, 1]]) * logit_grads.sum())
    is_nonzero = embeddings.any(axis=1)
    return ToxicityModel(buckets[is_nonzero], embeddings[is_nonzero], weights, bias[0])


class _BagOfWords:
    """Bag-of-words features, with each distinct word represented by hashed character n-grams."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
        self._codes = words.codes
        self._offsets = words.offsets
        self._counts = words.counts
        vocabulary = [
            word.decode() for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        chars = np.frombuffer(f"<{'><'.join(vocabulary)}>".encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 2
        ngram_counts = {size: np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES}
        self._subword_offsets = lengths_to_offsets(sum(ngram_counts.values()))
        self.subwords = np.empty(self._subword_offsets[-1], np.int32)
        word_starts = lengths_to_offsets(lengths)[:-1]
        write_offsets = self._subword_offsets[:-1]
        hashes = np.zeros(len(chars) + 1, np.uint64)
        for size in range(1, max(NGRAM_SIZES) + 1):
            hashes = splitmix64(hashes[:-1] + chars[size - 1 :])
            if size in ngram_counts:
                ngram_hashes = hashes[concat_ranges(word_starts, ngram_counts[size])]
                self.subwords[concat_ranges(write_offsets, ngram_counts[size])] = (
                    ngram_hashes & (NUM_BUCKETS - 1)
                )
                write_offsets = write_offsets + ngram_counts[size]

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the subword values of each word and return the smoothed mean for each text."""
        word_values = reduce_segments(
            bucket_values[self.subwords], self._subword_offsets
        ).astype(float)
        return reduce_segments(word_values[self._codes], self._offsets) / (
            self._counts + _PRIOR_WORDS
        )

    def spread(self, text_grads: np.ndarray, n_buckets: int) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets (the transpose of `average`)."""
        word_grads = np.repeat(text_grads / (self._counts + _PRIOR_WORDS), self._counts)
        subword_grads = np.repeat(
            np.bincount(self._codes, word_grads), np.diff(self._subword_offsets)
        )
        return np.bincount(self.subwords, subword_grads, n_buckets)


class _Adam:
    """In-place Adam optimizer for a matrix, with per-row step sizes and a group-lasso proximal step."""

    def __init__(self, values: np.ndarray, rate: float, sparsity: float = 0.0):
        self._values = values
        self._rate = rate
        self._sparsity = sparsity
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros(len(values), values.dtype)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SCALE_MEMORY) * (
            np.vecdot(gradient, gradient) - self._square
        )
        step_sizes = self._rate / (
            np.sqrt(self._square / (1 - _SCALE_MEMORY**self._steps)) + 1e-9
        )
        self._values -= (step_sizes / (1 - _MOMENTUM**self._steps))[
            :, None
        ] * self._mean
        norms = np.sqrt(np.vecdot(self._values, self._values)) + 1e-12
        self._values *= np.maximum(1 - step_sizes * self._sparsity / norms, 0)[:, None]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
