"""Resolve patient identities across tenants using shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode_outer, struct, when

from opsflow.functions import hl7
from opsflow.operators.graphs import connected_components
from opsflow.operators.keyed import skew_aware_join
from opsflow.plans.clinical.messages import PATIENT_KEYS, filter_patient_messages
from opsflow.storage import materialize

PLACEHOLDER_NUMBER = "999999999"


def build_identity_clusters(messages_df: DataFrame) -> DataFrame:
    """Cluster patients that are directly or transitively connected by shared identifiers.

    An identifier is the number and assigning authority of a PID-3 repetition. Each cluster is
    identified by its minimum patient key.
    """
    identifiers_df = materialize(_extract_identifiers(messages_df), "identifiers")
    valid_identifiers_df = identifiers_df.dropna(subset="identifier")
    # Link each patient to the identifier's minimum patient key to avoid generating all pairs.
    representatives_df = (
        valid_identifiers_df.groupBy("identifier")
        .agg(F.min("node").alias("target"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges_df = skew_aware_join(
        valid_identifiers_df, representatives_df, "identifier", "inner"
    ).withColumnRenamed("node", "source")
    components_df = materialize(connected_components(edges_df), "components")
    clusters_df = components_df.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    linked_df = skew_aware_join(components_df, clusters_df, "component", "inner")
    all_patients_df = (
        identifiers_df.select("node").distinct().join(linked_df, "node", "left")
    )
    return all_patients_df.selectExpr(
        "node.*",
        "coalesce(least, node).tenantid AS cluster_tenantid",
        "coalesce(least, node).patientid AS cluster_patientid",
        "coalesce(size, 1) AS cluster_size",
    )


def _extract_identifiers(messages_df: DataFrame) -> DataFrame:
    """Return distinct patient (`node`) and identifier pairs, with invalid identifiers as null."""
    exploded_df = filter_patient_messages(messages_df).select(
        struct(*PATIENT_KEYS).alias("node"),
        explode_outer(hl7.field_repetitions("pid", 3)).alias("text"),
    )
    parsed_df = exploded_df.withColumn("parts", hl7.components(col("text"))).selectExpr(
        "node", "get(parts, 0) AS number", "get(parts, 3) AS authority"
    )
    is_valid = ~col("number").isin("", PLACEHOLDER_NUMBER) & (col("authority") != "")
    identifier = when(is_valid, concat_ws("^", "number", "authority"))
    return parsed_df.select("node", identifier.alias("identifier")).distinct()
