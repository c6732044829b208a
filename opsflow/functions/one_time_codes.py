"""Time-based one-time passwords (TOTP, RFC 6238) and their base32 secrets.

Spark has no built-in HMAC or secure random function, so both are implemented as Arrow UDFs.
"""

import base64
import functools
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    length,
    lit,
    pmod,
    regexp_extract,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType

from opsflow.functions.urls import query_parameter

STEP_SECONDS = 30
DIGITS = 6
SECRET_BYTES = 20


def is_base32(text: Column) -> Column:
    """Check whether a string is non-empty and contains only base32 characters and `=`."""
    return text.rlike(r"\A[A-Z2-7=]++\z")


def is_usable_secret(secret: Column) -> Column:
    """Check whether a padded or unpadded secret can be decoded to a key."""
    unpadded_length = length(regexp_extract(secret, r"\A([A-Z2-7]++)=*+\z", 1))
    return (unpadded_length > 0) & (unpadded_length % 8).isin(0, 2, 4, 5, 7)


def extract_uri_secret(uri: Column) -> Column:
    """Extract the base32 `secret` from an `otpauth://totp/` URI; null if missing or invalid."""
    secret = query_parameter(uri, "secret")
    return when(uri.contains("otpauth://totp/") & is_base32(secret), secret)


def totp_code(secret: Column, timestamp: Column) -> Column:
    """Compute the six-digit TOTP code at `timestamp`; null if the secret is missing or invalid."""
    seconds = unix_seconds(timestamp)
    step = call_function(
        "div", seconds - pmod(seconds, STEP_SECONDS), lit(STEP_SECONDS)
    )
    return arrow_udf(_codes, StringType())(when(is_usable_secret(secret), secret), step)


def seconds_left(timestamp: Column) -> Column:
    """Return the number of seconds (1 to 30) until the code at `timestamp` expires."""
    return (STEP_SECONDS - pmod(unix_seconds(timestamp), STEP_SECONDS)).cast("int")


def fill_missing_secret(given: Column) -> Column:
    """Replace null or empty secrets with randomly generated ones."""
    return arrow_udf(_fill_secrets, StringType()).asNondeterministic()(given)


def _codes(given: pa.Array, steps: pa.Array) -> pa.Array:
    decode = functools.cache(_decode_secret)
    pairs = zip(given.to_pylist(), steps.to_pylist())
    return pa.array(
        [secret and _compute_hotp(decode(secret), step) for secret, step in pairs],
        pa.string(),
    )


def _decode_secret(secret: str) -> bytes:
    unpadded = secret.rstrip("=")
    return base64.b32decode(unpadded + "=" * (-len(unpadded) % 8))


def _compute_hotp(key: bytes, step: int) -> str:
    digest = hmac.digest(key, step.to_bytes(8, "big", signed=True), "sha1")
    offset = digest[-1] & 0x0F
    truncated_hash = int.from_bytes(digest[offset : offset + 4], "big") & 0x7FFFFFFF
    return str(truncated_hash % 10**DIGITS).zfill(DIGITS)


def _fill_secrets(given: pa.Array) -> pa.Array:
    return pa.array(
        [secret or _generate_secret() for secret in given.to_pylist()], pa.string()
    )


def _generate_secret() -> str:
    return base64.b32encode(secrets.token_bytes(SECRET_BYTES)).decode()
