"""CLI commands for the text operators. Each reads Parquet tables and writes a new directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from opsflow.cli import build_parser, run_command
from opsflow.llm import (
    decontamination,
    jaccard,
    line_dedup,
    personal_data,
    repetition,
    secret_scan,
    toxicity,
)
from opsflow.llm.packing import pack_documents
from opsflow.llm.ppm import load_ppm, train_ppm
from opsflow.llm.scoring import score_documents
from opsflow.llm.token_files import read_token_files, write_token_files

COMMANDS: list[Callable] = []


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the text operators."""
    run_command(build_parser("opsflow.llm", COMMANDS), argv, spark)


def _register_command(function: Callable) -> Callable:
    COMMANDS.append(function)
    return function


@_register_command
def drop_repetitive(
    spark: SparkSession,
    docs: DataFrame,
    output: str,
    min_words: int = repetition.RepetitionRules.min_words,
    max_covered_percent: int = repetition.RepetitionRules.max_covered_percent,
) -> None:
    """Drop documents that are too short or too repetitive."""
    rules = repetition.RepetitionRules(
        min_words, max_covered_percent=max_covered_percent
    )
    repetition.drop_repetitive(docs, rules).write.parquet(output)


@_register_command
def drop_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    output: str,
    min_lines: int = line_dedup.LineDedupRules.min_lines,
    min_words: int = line_dedup.LineDedupRules.min_words,
) -> None:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence."""
    rules = line_dedup.LineDedupRules(min_lines, min_words)
    line_dedup.drop_repeated_runs(docs, rules).write.parquet(output)


@_register_command
def drop_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    output: str,
    shingle_words: int = jaccard.SimilarityConfig.shingle_words,
    percent: int = jaccard.SimilarityConfig.percent,
) -> None:
    """Keep the first document of each group of near duplicates."""
    config = jaccard.SimilarityConfig(shingle_words, percent)
    jaccard.drop_near_duplicates(docs, config).write.parquet(output)


@_register_command
def similar_pairs(
    spark: SparkSession,
    docs: DataFrame,
    output: str,
    shingle_words: int = jaccard.SimilarityConfig.shingle_words,
    percent: int = jaccard.SimilarityConfig.percent,
) -> None:
    """Write all similar `pairs` of distinct texts, and the `members` that each text represents."""
    result = jaccard.similar_pairs(
        docs, jaccard.SimilarityConfig(shingle_words, percent)
    )
    result.members.write.parquet(f"{output}/members")
    result.pairs.write.parquet(f"{output}/pairs")


@_register_command
def decontaminate(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    output: str,
    phrase_words: int = decontamination.OverlapRules.phrase_words,
) -> None:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    rules = decontamination.OverlapRules(phrase_words)
    decontamination.decontaminate(docs, benchmark, rules).write.parquet(output)


@_register_command
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, output: str, seeds: DataFrame | None = None
) -> None:
    """Replace PII with its type. Optional seeds list extra identifiers by `kind` and `value`."""
    personal_data.redact_personal_data(docs, seeds=seeds).write.parquet(output)


@_register_command
def find_secret_candidates(
    spark: SparkSession, docs: DataFrame, output: str, path_column: str | None = None
) -> None:
    """Write candidate credentials and their values, to be labelled with `is_secret`."""
    secret_scan.find_candidates(docs, path_column).write.parquet(output)


@_register_command
def train_secret_filter(
    spark: SparkSession, docs: DataFrame, findings: DataFrame, model: str
) -> None:
    """Train a random forest on labelled candidates, using common corpus words as the dictionary."""
    secret_scan.train_filter(
        findings, secret_scan.build_dictionary(docs), model_path=model
    )


@_register_command
def redact_secrets(
    spark: SparkSession,
    docs: DataFrame,
    model: str,
    output: str,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> None:
    """Redact the candidates that a trained model classifies as credentials."""
    secret_filter = secret_scan.SecretFilter.load(spark, model)
    secret_scan.redact_secrets(
        docs, secret_filter, path_column, threshold
    ).write.parquet(output)


@_register_command
def train_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, model: str
) -> None:
    """Train the toxicity classifier on documents labelled as `toxic` or not."""
    toxicity.train_toxicity(docs, labels).save(spark, model)


@_register_command
def score_toxicity(
    spark: SparkSession, docs: DataFrame, model: str, output: str
) -> None:
    """Predict the probability that each document is toxic."""
    toxicity.score_toxicity(
        docs, toxicity.ToxicityModel.load(spark, model)
    ).write.parquet(output)


@_register_command
def train_language_model(
    spark: SparkSession, docs: DataFrame, model: str, order: int = 4
) -> None:
    """Train a byte-level PPM (prediction by partial matching) model on all documents."""
    train_ppm(docs, order).weights.write.parquet(model)


@_register_command
def score_language(
    spark: SparkSession, docs: DataFrame, model: str, output: str
) -> None:
    """Compute each document's log10 probability and code length under a trained model."""
    score_documents(docs, load_ppm(spark, model)).write.parquet(output)


@_register_command
def pack(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    output: str,
    window: int = 4096,
    pad_id: int = 0,
) -> None:
    """Tokenise the documents and pack them into padded, fixed-length sequences."""
    pack_documents(docs, tokenizer, end_id, window).sequences(pad_id).write.parquet(
        output
    )


@_register_command
def write_tokens(
    spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, output: str
) -> None:
    """Tokenise the documents and write the token ids to compressed files."""
    write_token_files(docs, output, tokenizer, end_id)


@_register_command
def read_tokens(
    spark: SparkSession, folder: str, first_doc_id: int, last_doc_id: int
) -> DataFrame:
    """Read and decompress the token ids for a range of documents."""
    return read_token_files(spark, folder, first_doc_id, last_doc_id)
