"""Scanning texts for credentials, with a random forest that removes the false positives.

A generous pattern finds *candidates*. Most are harmless: checksums, ids, placeholders and long
names. The forest tells them apart by their length, their changes between kinds of characters, how
much of them is dictionary words, their document's path and the words beside them.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    transform,
)

from opsflow.llm.corpus import count_keys, deduplicate_by_doc_id, select_texts
from opsflow.llm.sampling import sample_by_hash, most_frequent_keys
from opsflow.llm.spans import locate_matches, with_spans_replaced
from opsflow.llm.words import NOT_ALPHANUMERIC, split_words
from opsflow.storage import materialize, materialize_with_count, scratch_folder

# Matches an assigned value, or a long token with a digit, an underscore or a camelCase boundary.
CANDIDATE_REGEX = (
    r"(?<![\w+/-])(?:(?=[\w+/-]{16})(?=[A-Za-z+/-]*?(?:[0-9_]|[a-z][A-Z]))[\w+/-]++={0,2}"
    r"""|(?<=[=:] ?["']?)[^\s"'/][^\s"']{7,}+)"""
)
NEIGHBOURS = 3

_CHAR_CLASSES = ("lower", "upper", "digit", "other")
_NUM_SHAPE_FEATURES = 3 + len(_CHAR_CLASSES) ** 2
_SHORTEST_WORD, _LONGEST_WORD = 3, 30
_CONTEXT_VOCABULARY_SIZE = 200


@dataclass(frozen=True)
class RandomForestConfig:
    """Random forest hyperparameters. Training uses up to `sample_findings` hash-sampled rows."""

    sample_findings: int = 20_000
    trees: int = 30
    depth: int = 12
    seed: int = 0


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    model: PipelineModel
    dictionary: Sequence[str]

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "SecretFilter":
        """Load a filter that `train_filter` saved to `model_path`."""
        words = (
            spark.read.parquet(f"{model_path}/dictionary").toArrow()["word"].to_pylist()
        )
        return cls(PipelineModel.load(f"{model_path}/forest"), words)

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add the `probability` that each `value` is a secret, given `path`, `before`, `after`."""
        predictions = self.model.transform(_extract_features(findings, self.dictionary))
        probability = vector_to_array("probability")[1]
        finding = col("finding").withField("probability", probability)
        return predictions.select(finding.alias("finding")).select("finding.*")


def build_dictionary(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the `size` most frequent ASCII-letter words in `docs`, regardless of language."""

    def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = split_words(texts, NOT_ALPHANUMERIC)
        pattern = f"^[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}$"
        indices = pc.indices_nonzero(
            pc.match_substring_regex(words.vocabulary, pattern)
        )
        return (
            words.vocabulary.take(indices).cast(pa.string()),
            words.frequencies()[indices],
        )

    return most_frequent_keys(
        materialize(count_keys(select_texts(docs), count_words, "string"), "words"),
        size,
    )


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Find candidate secrets for labelling or classification.

    Each row has the `doc_id`, the matched `value`, its `start` and `end` in code points, and the
    text `before` and `after` it. The `path` column is copied from the document column named by the
    `path` argument, or is null if none is given.
    """
    path_col = (col(path) if path else lit(None)).cast("string").alias("path")
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text", path_col))
    return locate_matches(texts, {"candidate": CANDIDATE_REGEX}).drop("kind")


def train_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    config: RandomForestConfig = RandomForestConfig(),
    model_path: str | None = None,
) -> SecretFilter:
    """Train a filter on `find_candidates` output labelled with a boolean `is_secret` column.

    Unlabelled findings and duplicates are dropped, and other nulls are treated as empty. Raises
    `ValueError` unless both classes are present. The filter is saved to `model_path` if given.
    """
    columns = ["value", "path", "before", "after", "is_secret"]
    labelled = findings.select(columns).dropna(subset="is_secret")
    sample = sample_by_hash(labelled, columns, config.sample_findings)
    features = _extract_features(sample, dictionary).withColumn(
        "label", expr("double(finding.is_secret)")
    )
    train_df, num_secrets = materialize_with_count(
        features.drop("finding"), "findings", col("label") == 1
    )
    if num_secrets in (0, train_df.count()):
        raise ValueError(
            "the labelled findings must include secrets and false positives"
        )
    stages = [
        CountVectorizer(
            inputCol="cues",
            outputCol="said",
            vocabSize=_CONTEXT_VOCABULARY_SIZE,
            binary=True,
        ),
        VectorSizeHint(inputCol="shape", size=_NUM_SHAPE_FEATURES),
        VectorAssembler(inputCols=["shape", "said"], outputCol="features"),
        RandomForestClassifier(
            numTrees=config.trees,
            maxDepth=config.depth,
            featureSubsetStrategy="onethird",
            maxMemoryInMB=32,
            seed=config.seed,
        ),
    ]
    spark = findings.sparkSession
    model_path = model_path or scratch_folder(spark, "secret-filter")
    # Save and reload the model to drop its training summary, which references the SparkSession
    # and cannot be serialized for tasks.
    Pipeline(stages=stages).fit(train_df).save(f"{model_path}/forest")
    dictionary_df = spark.createDataFrame(
        pa.table({"word": pa.array(dictionary, pa.string())})
    )
    dictionary_df.write.parquet(f"{model_path}/dictionary")
    return SecretFilter.load(spark, model_path)


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `start`, `end`, `probability` and `is_secret` for each candidate.

    Matched values are omitted so the result can be shared. Null and empty texts have no candidates.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    predictions = secret_filter.judge(find_candidates(docs, path))
    is_secret = (col("probability") >= threshold).alias("is_secret")
    return predictions.select("doc_id", "start", "end", "probability", is_secret)


def redact_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each span flagged by `scan_secrets` with `[secret]`, preserving all columns.

    Documents without secrets, including those with null text, are unchanged.
    """
    secrets = scan_secrets(docs, secret_filter, path, threshold).filter("is_secret")
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_df = materialize(secrets.groupBy("doc_id").agg(spans), "secrets")
    return with_spans_replaced(
        deduplicate_by_doc_id(docs), spans_df, lambda span: lit("[secret]")
    )


def extract_shape_features(value: str, automaton: ahocorasick.Automaton) -> list[float]:
    """Return the length, entropy, dictionary coverage and character class transition rates."""
    size = max(len(value), 1)
    entropy = sum(n * math.log2(size / n) for n in Counter(value).values()) / size
    matches = automaton.iter(value.lower()) if len(automaton) else ()
    covered_positions = {
        pos for end, length in matches for pos in range(end - length, end)
    }
    transitions = Counter(pairwise(map(_char_class, value)))
    transition_rates = [
        transitions[pair] / size for pair in product(_CHAR_CLASSES, repeat=2)
    ]
    return [len(value), entropy, len(covered_positions) / size, *transition_rates]


def build_word_automaton(dictionary: Sequence[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that matches dictionary words and reports their lengths."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary:
        automaton.add_word(word)
    automaton.make_automaton()
    return automaton


def _extract_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Return each row as a `finding` struct with its `shape` vector and context tokens (`cues`)."""

    @arrow_udf("array<double>")
    def extract_shape_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_word_automaton(dictionary)
        for batch in batches:
            features = [
                extract_shape_features(value or "", automaton)
                for value in batch.to_pylist()
            ]
            yield pa.array(features, pa.list_(pa.float64()))

    def tokenize(column: str) -> Column:
        spaced = regexp_replace(coalesce(column, lit("")), "(?<=[a-z])(?=[A-Z])", " ")
        return regexp_extract_all(lower(spaced), lit(r"\p{L}+"), 0)

    def add_prefix(prefix: str, tokens: Column) -> Column:
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    preceding_tokens = reverse(tokenize("before"))
    context_tokens = concat(
        array(concat_ws(":", lit("key"), get(preceding_tokens, 0))),
        add_prefix("before", F.slice(preceding_tokens, 1, NEIGHBOURS)),
        add_prefix("after", F.slice(tokenize("after"), 1, NEIGHBOURS)),
        add_prefix("path", tokenize("path")),
    )
    shape = array_to_vector(extract_shape_udf("value")).alias("shape")
    return findings.select(
        struct("*").alias("finding"), shape, context_tokens.alias("cues")
    )


def _char_class(char: str) -> str:
    if char.isalpha():
        return "upper" if char.isupper() else "lower"
    return "digit" if char.isdigit() else "other"
