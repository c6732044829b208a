"""Inventory jobs that read the `inventory_responses` table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.plans.inventory import instances
from opsflow.plans.inventory.listings import COMPUTE, DATABASE, export_listing
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder

STAGE_SERVER_TAGS = {"Name": "STAGE-CoreServer-AS", "env": "stage"}
STAGE_SERVER_NAMES = {"Name": "STAGE-CoreServer-*"}


def compute_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the running and stopped compute instances, and return the listing."""
    output_dir = scratch_folder(spark, "inventory")
    return export_listing(_read_responses(spark, data_dir), COMPUTE, output_dir).rows


def database_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the database instances, and return the listing."""
    output_dir = scratch_folder(spark, "inventory")
    return export_listing(_read_responses(spark, data_dir), DATABASE, output_dir).rows


def instances_by_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, state and IP addresses of instances with the staging server name prefix."""
    matched = instances.find_by_tags(
        _read_responses(spark, data_dir), STAGE_SERVER_NAMES
    )
    return instances.addresses(matched)


def instance_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one line of text per compute instance."""
    return instances.format_listing_lines(_read_compute_instances(spark, data_dir))


def resource_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag coverage by profile, resource type and tag key."""
    return instances.calculate_tag_coverage(
        instances.union_resources(_read_responses(spark, data_dir))
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_responses")


def _read_compute_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return instances.compute_instances(_read_responses(spark, data_dir))
