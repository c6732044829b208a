"""Registry jobs that run on the `otp_registry` and `otp_requests` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.plans.registry import clients, requests
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder


def registry_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrol the requested clients and return the outcome of each request."""
    return clients.enrol(
        _read_registry(spark, data_dir),
        _read_request_log(spark, data_dir),
        _new_output_path(spark),
    )


def registry_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log against the registry and return the remaining clients, newest first."""
    registry_df = clients.replay_log(
        _read_registry(spark, data_dir),
        _read_request_log(spark, data_dir),
        _new_output_path(spark),
    )
    return clients.rank_by_recency(registry_df)


def registry_last_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's last-used timestamp from the request log."""
    registry_df = _read_registry(spark, data_dir)
    log_df = _read_request_log(spark, data_dir)
    return clients.update_last_used(registry_df, log_df, _new_output_path(spark))


def qr_secret_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the TOTP secret from the QR text of each import request."""
    return requests.extract_qr_imports(_read_request_log(spark, data_dir))


def one_time_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each login request supplied the correct TOTP code."""
    return requests.audit_totp_codes(
        _read_request_log(spark, data_dir), _read_registry(spark, data_dir)
    )


def rate_limit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the rate limiter and flag the admitted requests."""
    return requests.replay_rate_limit(_read_request_log(spark, data_dir))


def high_volume_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses that account for at least 0.5% of all requests."""
    return requests.find_high_volume_ips(_read_request_log(spark, data_dir))


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "otp_registry")


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "otp_requests")


def _new_output_path(spark: SparkSession) -> str:
    return scratch_folder(spark, "registry")
