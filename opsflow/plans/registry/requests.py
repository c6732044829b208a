"""Request log processing: validation, QR secret extraction, TOTP audits and rate limiting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from opsflow.functions import one_time_codes
from opsflow.operators.filters import first_failed_rule
from opsflow.operators.rate_limit import apply_rate_limit
from opsflow.storage import materialize

# Requests are applied in this order.
REQUEST_ORDER = ["requested_at", "request_id"]

MAX_NAME_LENGTH = 100

# Maximum admitted requests per IP address per window. Token requests have a lower limit.
WINDOW_SECONDS = 60
REQUEST_LIMIT = 100
TOKEN_LIMIT = 10


def filter_requests(log_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return deduplicated requests for the given endpoints, or for all if none are given."""
    filtered_df = (
        log_df.filter(col("endpoint").isin(*endpoints)) if endpoints else log_df
    )
    return filtered_df.distinct()


def name_violations() -> dict[str, Column]:
    """Return the failure condition of each `client_name` validation rule, keyed by rule name."""
    length = F.length("client_name")
    return {
        "name_length": length.isNull() | ~length.between(1, MAX_NAME_LENGTH),
        "name_characters": col("client_name").rlike("[^A-Za-z0-9 _-]"),
    }


def has_bad_secret() -> Column:
    """Return whether `given_secret` contains a non-base32 character. The result is never null."""
    return col("given_secret").rlike("[^A-Z2-7=]").eqNullSafe(True)


def extract_qr_secret() -> dict[str, Column]:
    """Return expressions for the QR text's `totp_secret` and its source format, `found_in`."""
    qr_text = col("qr_text")
    uri_secret = one_time_codes.extract_uri_secret(qr_text)
    is_raw = one_time_codes.is_base32(qr_text)
    return {
        "totp_secret": coalesce(uri_secret, when(is_raw, qr_text)),
        "found_in": when(is_raw, "raw")
        .when(uri_secret.isNotNull(), "uri")
        .otherwise("none"),
    }


def extract_qr_imports(log_df: DataFrame) -> DataFrame:
    """Extract the TOTP secret from each QR import request."""
    imports_df = filter_requests(log_df, "import_qr").withColumns(extract_qr_secret())
    return imports_df.select("request_id", "totp_secret", "found_in")


def audit_totp_codes(log_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Check each login's submitted code against the client's expected TOTP at request time."""
    logins_df = filter_requests(log_df, "login").join(
        registry_df.select("client_name", "totp_secret"), "client_name", "left"
    )
    expected_code = one_time_codes.totp_code(col("totp_secret"), col("requested_at"))
    verdict_rules = {
        "unknown_client": isnull("totp_secret"),
        "bad_secret": isnull("expected_code"),
        "match": expr("typed_code = expected_code"),
        "mismatch": lit(True),
    }
    return logins_df.withColumn("expected_code", expected_code).select(
        "request_id",
        "client_name",
        "expected_code",
        one_time_codes.seconds_left(col("requested_at")).alias("seconds_left"),
        first_failed_rule(verdict_rules).alias("verdict"),
    )


def with_rate_limits(log_df: DataFrame) -> DataFrame:
    """Add the `key` and `max_requests` columns required by the rate limiter."""
    limit = when(col("endpoint") == "token", TOKEN_LIMIT).otherwise(REQUEST_LIMIT)
    return log_df.withColumns({"key": col("client_ip"), "max_requests": limit})


def replay_rate_limit(log_df: DataFrame) -> DataFrame:
    """Flag the requests that the rate limiter admits, counting per IP across all endpoints."""
    requests_df = (
        with_rate_limits(log_df)
        .select("key", *REQUEST_ORDER, "max_requests")
        .distinct()
    )
    decisions_df = apply_rate_limit(requests_df, WINDOW_SECONDS)
    return decisions_df.selectExpr(
        "request_id", "key AS client_ip", "recent_admitted", "admitted"
    )


def find_high_volume_ips(log_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the IP addresses that account for at least `min_share` of all requests.

    Deduplicating the log already requires a shuffle, after which exact counts cost little more
    than an approximate sketch, so `requests_estimate` is exact.
    """
    requests_df = log_df.select("request_id", "client_ip").dropna().distinct()
    counts_df = requests_df.groupBy("client_ip").agg(
        count("*").alias("requests_estimate")
    )
    counts_df = materialize(counts_df, "addresses")
    with_total_df = counts_df.withColumn(
        "total_requests", counts_df.agg(F.sum("requests_estimate")).scalar()
    )
    return with_total_df.filter(expr("requests_estimate / total_requests") >= min_share)
