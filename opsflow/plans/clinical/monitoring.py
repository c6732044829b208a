"""Feed volume and latency metrics. Duplicate envelopes count as separate deliveries."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    percentile_approx,
    window,
    xxhash64,
)

from opsflow.functions.times import elapsed, truncate_to_month, parse_clock_time
from opsflow.operators.columns import with_computed_once
from opsflow.plans.clinical.messages import PATIENT_KEYS, filter_patient_messages

# 2^15 registers give a standard error of 0.6 percent in 32 KB per sketch.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}
LATENESS_THRESHOLD = dt.timedelta(hours=1)


def estimate_distinct_patients(messages: DataFrame) -> DataFrame:
    """Estimate distinct patients per feed and landing month. A null key marks a total row.

    HyperLogLog sketches are built once from the messages, then merged to compute the totals.
    """
    sketches = (
        filter_patient_messages(messages)
        .groupBy("feed", truncate_to_month(col("landed_at")).alias("month_start"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg(xxhash64(*PATIENT_KEYS), SKETCH_BITS).alias("sketch"),
        )
    )
    merged = sketches.cube("feed", "month_start").agg(
        F.sum("deliveries").alias("deliveries"), hll_union_agg("sketch").alias("sketch")
    )
    # Union each sketch with itself: an unmerged sketch uses an estimator that depends on row order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.select(
        "feed", "month_start", "deliveries", estimate.alias("patients_estimate")
    )


def compute_lag_quantiles(messages: DataFrame) -> DataFrame:
    """Compute each feed's approximate quantiles and maximum of creation-to-landing lag in seconds."""
    lag = elapsed(parse_clock_time(col("createdat")), col("landed_at"))
    feed_stats = (
        with_computed_once(messages, "lag", lag)
        .dropna(subset="lag")
        .groupBy("feed")
        .agg(
            count("*").alias("deliveries"),
            percentile_approx("lag", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "lags"
            ),
            F.max("lag").alias("max_lag"),
        )
    )
    quantiles = (get("lags", index).alias(name) for index, name in enumerate(QUANTILES))
    return feed_stats.select("feed", "deliveries", *quantiles, "max_lag")


def compute_hourly_volume(messages: DataFrame) -> DataFrame:
    """Count deliveries per feed and creation hour, for a batch or streaming DataFrame.

    Messages without a parsable creation time are counted as `undated` in their landing hour.
    """
    timestamped = messages.withColumn("created_at", parse_clock_time(col("createdat")))
    hourly_window = window(coalesce("created_at", "landed_at"), "1 hour")
    counts = timestamped.groupBy("feed", hourly_window).agg(
        count("*").alias("deliveries"),
        count_if(col("landed_at") > col("created_at") + LATENESS_THRESHOLD).alias(
            "late_deliveries"
        ),
        count_if(isnull("created_at")).alias("undated"),
    )
    return counts.selectExpr(
        "feed", "window.start AS hour_start", "deliveries", "late_deliveries", "undated"
    )
