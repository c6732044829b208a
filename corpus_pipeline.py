"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns, and
stages that modify the text recompute `n_chars`.

Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`, passes other columns through
regardless of name, and returns an empty result for empty input. Null and empty texts fail the
quality rules; later stages would leave them unchanged and pack each as a single end token.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32

from opsflow.llm.decontamination import decontaminate
from opsflow.llm.jaccard import drop_near_duplicates
from opsflow.llm.line_dedup import drop_repeated_runs
from opsflow.llm.packing import pack_documents
from opsflow.llm.queries import END_ID, PACKING_TOKENIZER
from opsflow.llm.repetition import drop_repetitive
from opsflow.llm.tokens import resolve_tokenizer_path
from opsflow.sources.tables import read_table
from opsflow.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or repetitive."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line sequences seen earlier in the corpus, dropping documents this leaves empty."""
    return _recompute_n_chars(drop_repeated_runs(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop benchmark-contaminated documents and remove benchmark passages from the rest."""
    return _recompute_n_chars(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and position in a 4,096-token sequence."""
    packed = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return packed.layout(crc32("ids").alias("ids_crc32"), col("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, compression="zstd")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
