"""Predefined queries that run each operator with standard parameters on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from opsflow.llm.decontamination import find_contamination
from opsflow.llm.jaccard import SimilarityConfig, jaccard_join
from opsflow.llm.line_dedup import find_repeated_runs
from opsflow.llm.packing import pack_documents
from opsflow.llm.personal_data import SEED_REGEXES, find_personal_data
from opsflow.llm.ppm import train_ppm
from opsflow.llm.repetition import evaluate_repetition
from opsflow.llm.scoring import score_documents, train_unigrams
from opsflow.llm.token_files import read_token_files, write_token_files
from opsflow.llm.tokens import resolve_tokenizer_path
from opsflow.llm.toxicity import score_toxicity, train_toxicity
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_FILE_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the well-formed ones."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(well_formed_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    well_formed_spans = F.filter("spans", lambda span: span.well_formed)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_REGEXES),
        sha2(format_spans(well_formed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(well_formed_spans)).cast("long").alias("n_discovered"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 13-gram overlap with the benchmark and the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    spans = transform("spans", lambda span: concat_ws(":", span.start, span.end))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        array_join(spans, ",").alias("removal_spans"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = evaluate_repetition(read_table(spark, data_dir, "documents"))
    detail_cols = ["n_maximal_repeats", "covered_chars", "longest_repeat"]
    return evaluated.select(*evaluated.drop(*detail_cols).columns, *detail_cols)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    packing = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return packing.layout(crc32("ids").alias("ids_crc32"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.85 on four-word shingles)."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join(
        docs, SimilarityConfig(shingle_words=4, percent=85)
    ).components()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    deduplicated = find_repeated_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("removed_lines", concat_ws(",", "removed_lines"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and a unigram baseline.

    Both models are trained on six of seven folds.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=7)
    train_docs = docs.filter(~is_held_out)
    scored = score_documents(docs, train_unigrams(train_docs), train_ppm(train_docs))
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to compressed token files, read them back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_folder(spark, "token-files")
    write_token_files(
        docs, folder, resolve_tokenizer_path(TOKEN_FILE_TOKENIZER), END_ID
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on three of four label folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _is_held_out(folds=4)
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~is_held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def _is_held_out(folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == 2
