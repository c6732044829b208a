"""Tests for encryption and one-time codes. Keys are published test vectors or synthetic."""

import base64
import datetime as dt

import pytest
from pyspark.sql.functions import lit

from opsflow.functions import one_time_codes
from tests.support import evaluate

# NIST SP 800-38A, F.2.5 (CBC-AES256): key, IV and first block.
NIST_KEY = "603deb1015ca71be2b73aef0857d77811f352c073b6108d72d9810a30914dff4"
NIST_IV = bytes(range(16))
NIST_PLAINTEXT = bytes.fromhex("6bc1bee22e409f96e93d7e117393172a")
NIST_CIPHERTEXT = bytes.fromhex("f58c4c04d6e5f1ba779eabfb5f7bfbd6")


def nist_block_decrypting_to(padded_plaintext: bytes) -> bytes:
    """Return an IV and ciphertext block that decrypt to `padded_plaintext`.

    In CBC mode, flipping bits in the IV flips the same bits in the first plaintext block.
    """
    return (
        bytes(a ^ b ^ c for a, b, c in zip(NIST_IV, NIST_PLAINTEXT, padded_plaintext))
        + NIST_CIPHERTEXT
    )


def test_totp_codes_match_rfc_6238_vectors(spark):
    # RFC 6238, appendix B (SHA-1), truncated to six digits.
    secret = lit(base64.b32encode(b"12345678901234567890").decode())
    codes = {
        59: "287082",
        1111111109: "081804",
        1234567890: "005924",
        20000000000: "353130",
    }
    timestamps = [
        dt.datetime.fromtimestamp(seconds, dt.timezone.utc) for seconds in codes
    ]
    actual = evaluate(
        spark, lambda ts: one_time_codes.totp_code(secret, ts), timestamps, "timestamp"
    )
    assert actual == list(codes.values())


def test_is_usable_secret(spark):
    cases = {
        "AB": True,
        "ABCDE===": True,
        "ABC": False,
        "A=B": False,
        "ab": False,
        "==": False,
    }
    assert evaluate(spark, one_time_codes.is_usable_secret, list(cases)) == list(
        cases.values()
    )
