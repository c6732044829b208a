"""Contact jobs that run on the `contact_exports` and `pages` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsflow.functions.urls import url_root
from opsflow.plans.contacts import sync
from opsflow.sources.tables import read_table


def contact_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot contacts into one row per property, with dates as epoch milliseconds."""
    return sync.unpivot_contact_properties(
        read_table(spark, data_dir, "contact_exports")
    )


def url_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the scheme and authority from each page's URL."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", url_root(col("url")).alias("url_root"))
