"""Tests for the encryption jobs, using the published keys for the sample tables."""

import base64
import hashlib
import json
from pathlib import Path

import pytest

from opsflow.plans.documents.state import read_state
from opsflow.plans.security import columns, pins, queries
from opsflow.sources.tables import read_table
from tests.support import documents, collect_sorted_rows, read_sample_rows, table

SAMPLE_KEY = "0123456789abcdef" * 4
SAMPLE_NEW_KEY = "fedcba9876543210" * 4


def encrypted_size(plaintext: bytes) -> int:
    return 16 + 16 * (len(plaintext) // 16 + 1)


def test_sample_workbooks_are_encrypted_with_unique_ivs(spark, data_dir):
    sheets = read_sample_rows(data_dir, "roster_sheets")
    workbooks = {
        s["sheet_id"]: s["workbook"] for s in sheets if s["workbook"] is not None
    }
    actual = collect_sorted_rows(queries.encrypt_files(spark, data_dir, SAMPLE_KEY))
    assert [(*row[:3], row[4]) for row in actual] == [
        (
            sheet_id,
            len(plaintext),
            encrypted_size(plaintext),
            hashlib.sha256(plaintext).hexdigest(),
        )
        for sheet_id, plaintext in sorted(workbooks.items())
    ]
    assert len({row[3][:16] for row in actual}) == len(actual)


def test_sample_patient_column_encryption_round_trips(spark, data_dir):
    messages = sorted(
        read_sample_rows(data_dir, "adt_messages"), key=lambda row: row["object_key"]
    )
    result_df = queries.encrypt_patient_columns(spark, data_dir, SAMPLE_KEY)
    decrypted_rows = collect_sorted_rows(
        result_df, "object_key", "pid_restored", "dob_restored", "pid_sealed_bytes"
    )
    for (_, pid, dob, size), original in zip(decrypted_rows, messages, strict=True):
        assert (pid, dob) == (original["pid"], original["dob"])
        assert size == (None if pid is None else encrypted_size(pid.encode()))


def test_write_encrypted_drops_plaintext_columns(spark, output):
    input_df = table(spark, "id int, name string", [(1, "Sam")])
    encrypted_df = columns.write_encrypted(input_df, ["name"], SAMPLE_KEY, output)
    assert encrypted_df.columns == ["id", "name_sealed"]


def test_decrypt_pins_skips_empty_and_non_string_values(spark):
    # These PINs are deliberately malformed for the test.
    pins_by_user = {
        "a": "not base64",
        "b": "QUJD",
        "c": 1234,
        "d": "",
        "e": {"pin": "x"},
    }
    export = {
        f"users/{user}": {"employeePin": pin} for user, pin in pins_by_user.items()
    }
    actual = collect_sorted_rows(
        pins.decrypt_pins(documents(spark, export), SAMPLE_KEY), "user_id", "status"
    )
    assert actual == [("a", "bad_encoding"), ("b", "short_iv")]
