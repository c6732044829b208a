"""Audit a document export by validating its JSON and profiling its fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
)

from opsflow.operators import json_objects
from opsflow.sources.documents import DATA, NAME, collection_name
from opsflow.storage import materialize


def validate_json(documents_df: DataFrame) -> DataFrame:
    """Check that each document contains exactly one valid JSON value and report its JSON type."""
    validated_df = documents_df.withColumn("json_kind", json_objects.json_kind(DATA))
    return validated_df.select(
        NAME, isnotnull("json_kind").alias("is_valid"), "json_kind"
    )


def profile_schema(documents_df: DataFrame) -> DataFrame:
    """Count the JSON objects in each collection by top-level field name and JSON type."""
    collection_docs_df = documents_df.filter(col(NAME).contains("/")).select(
        collection_name(), DATA
    )
    parsed_df = json_objects.with_parsed_object(
        collection_docs_df, DATA, "body"
    ).filter(isnotnull("body"))
    # Append a null sentinel field to each document so the same pass also counts documents.
    exploded_fields = explode(array_append(json_objects.members("body"), lit(None)))
    counts_df = (
        parsed_df.withColumn("member", exploded_fields)
        .groupBy(
            "collection_name",
            col("member.name").alias("member_name"),
            expr(json_objects.token_kind_sql("member.token")).alias("json_kind"),
        )
        .agg(count("*").alias("documents"))
    )
    counts_df = materialize(counts_df, "member-counts")
    collection_sizes_df = counts_df.filter(isnull("member_name")).selectExpr(
        "collection_name", "documents AS collection_documents"
    )
    return counts_df.dropna(subset="member_name").join(
        collection_sizes_df, "collection_name"
    )
