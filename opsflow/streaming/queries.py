"""Queries that run the streaming jobs over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.sources.tables import stream_table
from opsflow.storage import scratch_folder
from opsflow.streaming.costs import DailySpend
from opsflow.streaming.rate_limit import RateLimiter


def cost_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily spend per account and service."""
    job = DailySpend(spark, scratch_folder(spark, "daily-spend"))
    job.catch_up(stream_table(spark, data_dir, "cost_responses"))
    return job.spend()


def rate_limit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire request log and return the rate limit decision for each request."""
    job = RateLimiter(spark, scratch_folder(spark, "rate-limit"))
    job.catch_up(stream_table(spark, data_dir, "otp_requests"))
    job.finish()
    return job.decisions()
