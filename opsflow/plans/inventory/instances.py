"""Flatten listing pages into compute and database instances, and query them.

Duplicate pages are dropped, but an instance listed on two different pages appears twice.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    isnotnull,
    lit,
    posexplode,
    when,
)

from opsflow.functions import pairs
from opsflow.functions.text import is_non_empty
from opsflow.functions.times import format_timestamp
from opsflow.operators.columns import union_by_name
from opsflow.operators.keyed import last_per_key, skew_aware_join

# An instance's position in the listings, used as the final tie-breaker between instances.
LISTING_ORDER = ("response_id", "reservation_no", "instance_no")
NAME_TAG = "Name"
NOT_AVAILABLE = "N/A"

_PAGE_COLUMNS = ["response_id", "profile_name", "account_id", "region_name"]


def compute_instances(responses: DataFrame) -> DataFrame:
    """Return one row per compute instance, with its page's profile, account and region."""
    reservations = responses.dropDuplicates(_PAGE_COLUMNS).select(
        *_PAGE_COLUMNS,
        posexplode("reservations").alias("reservation_no", "reservation")
    )
    return _explode_instances(reservations, "reservation.instances")


def database_instances(responses: DataFrame) -> DataFrame:
    """Return one row per database instance, with its page's profile, account and region."""
    pages = responses.dropDuplicates(_PAGE_COLUMNS).withColumn("reservation_no", lit(0))
    return _explode_instances(pages, "db_instances")


def union_resources(responses: DataFrame) -> DataFrame:
    """Union compute and database instances, adding `resource_type` and `resource_id`."""
    compute_columns = {
        "resource_type": lit("compute"),
        "resource_id": col("instance_id"),
    }
    database_columns = {
        "resource_type": lit("database"),
        "resource_id": col("db_identifier"),
    }
    return union_by_name(
        [
            compute_instances(responses).withColumns(compute_columns),
            database_instances(responses).withColumns(database_columns),
        ]
    )


def filter_by_tags(instances: DataFrame, tag_filters: Mapping[str, str]) -> DataFrame:
    """Keep the instances that have a matching tag for every key. `prefix*` matches a prefix."""
    for key, pattern in tag_filters.items():
        instances = instances.filter(_has_tag(col("tags"), key, pattern))
    return instances


def find_by_tags(responses: DataFrame, tag_filters: Mapping[str, str]) -> DataFrame:
    """Apply `filter_by_tags` to compute instances, pruning unmatched pages before the shuffle."""

    def flatten_non_null(arrays: Column) -> Column:
        return flatten(array_compact(arrays))

    page_tags = flatten_non_null(
        flatten_non_null(col("reservations.instances"))["tags"]
    )
    for key, pattern in tag_filters.items():
        responses = responses.filter(_has_tag(page_tags, key, pattern))
    return filter_by_tags(compute_instances(responses), tag_filters)


def summarize(instances: DataFrame) -> DataFrame:
    """Return each instance's last Name tag, private IP, launch time and state ('N/A' if null)."""
    summary_columns = {
        "instance_name": pairs.last_value(*_tag_lists(), NAME_TAG),
        "private_ip": col("private_ip"),
        "launch_time": format_timestamp(col("launch_time")),
        "status": col("state_name"),
    }
    summary = instances.withColumns(summary_columns).select(
        "instance_id", *summary_columns
    )
    return summary.fillna(NOT_AVAILABLE, list(summary_columns))


def addresses(instances: DataFrame) -> DataFrame:
    """Return each instance's first Name tag, type, state and IP addresses."""
    return instances.select(
        "profile_name",
        "region_name",
        pairs.first_value(*_tag_lists(), NAME_TAG).alias("instance_name"),
        "instance_id",
        "instance_type",
        "state_name",
        "public_ip",
        "private_ip",
    )


def format_listing_lines(instances: DataFrame) -> DataFrame:
    """Format one line per instance: launch time, type, key, ID and region ('None' if null)."""
    launch_time = concat(format_timestamp(col("launch_time")), lit("+00:00"))
    fields = (launch_time, "instance_type", "key_name", "instance_id", "region_name")
    line = array_join(array(*fields), " | ", "None")
    return instances.select("profile_name", line.alias("listing_line"))


def calculate_tag_coverage(resources: DataFrame) -> DataFrame:
    """Count tagged resources and distinct values per profile, resource type and tag key.

    Empty tag values are ignored. Resources are deduplicated, keeping the last listing of each.
    """
    group_keys = ["profile_name", "resource_type"]
    resource_keys = [*group_keys, "region_name", "resource_id"]
    listings = resources.dropna(subset="resource_id").select(
        *resource_keys, *LISTING_ORDER, "tags"
    )
    latest = last_per_key(listings, resource_keys, LISTING_ORDER)
    tags = latest.select(
        *group_keys, explode(pairs.to_map(*_tag_lists())).alias("tag_key", "value")
    )
    non_empty_value = when(is_non_empty(col("value")), col("value"))
    tag_counts = tags.groupBy(*group_keys, "tag_key").agg(
        count(non_empty_value).alias("tagged"),
        count_distinct(non_empty_value).alias("distinct_values"),
    )
    totals = latest.groupBy(*group_keys).agg(count("*").alias("resources"))
    return skew_aware_join(tag_counts, totals, group_keys, "inner")


def _explode_instances(df: DataFrame, array_column: str) -> DataFrame:
    exploded = df.select("*", posexplode(array_column).alias("instance_no", "instance"))
    instances = exploded.filter(isnotnull("instance"))
    return instances.select(
        *_PAGE_COLUMNS, "reservation_no", "instance_no", "instance.*"
    )


def _has_tag(tags: Column, key: str, pattern: str) -> Column:
    def matches(tag: Column) -> Column:
        if pattern.endswith("*"):
            return (tag["tag_key"] == key) & tag["tag_value"].startswith(pattern[:-1])
        return (tag["tag_key"] == key) & (tag["tag_value"] == pattern)

    return exists(tags, matches)


def _tag_lists() -> tuple[Column, Column]:
    return col("tags.tag_key"), col("tags.tag_value")
