"""Tests for the client registry. All clients and secrets are fictional."""

import base64
import datetime as dt
import hmac
import random
import re

from opsflow.plans.registry import clients, queries
from opsflow.sinks.store import Store
from tests import brute_force
from tests.support import (
    make_input_table,
    collect_sorted_rows,
    read_sample_rows,
    utc,
    naive_datetime,
)

START = utc("2024-01-01")


def make_request(
    request_id: int, endpoint: str, name: str | None, second: int = 0, **columns
) -> dict:
    metadata = {
        "requested_at": START + dt.timedelta(seconds=second),
        "request_id": request_id,
    }
    return {**metadata, "endpoint": endpoint, "client_name": name, **columns}


def make_registry_df(spark, *names: str):
    rows = [
        (name, client_id, "SECRET22", START, None)
        for client_id, name in enumerate(names, 1)
    ]
    return make_input_table(spark, "otp_registry", rows)


def read_stored_registry(spark, output: str):
    return Store(spark, output).read_latest(clients.REGISTRY_TABLE)


def test_enrolment_validates_and_assigns_available_names_to_earliest_request(
    spark, output
):
    log = [
        make_request(1, "create", "New One", second=9, given_secret="LATER"),
        make_request(2, "create", " New One ", second=1),
        make_request(2, "create", " New One ", second=1),
        make_request(3, "create", "Old"),
        make_request(4, "create", "old", given_secret="OWN2"),
        make_request(5, "create", "@" * 101, given_secret="1"),
        make_request(6, "create", None),
    ]
    requests_df = make_input_table(spark, "otp_requests", log)
    outcomes_df = clients.enrol(make_registry_df(spark, "Old"), requests_df, output)
    assert collect_sorted_rows(outcomes_df) == [
        (1, "conflict", [], "New One", "New_One", False),
        (2, "created", [], "New One", "New_One", True),
        (3, "conflict", [], "Old", "Old", False),
        (4, "created", [], "old", "old", False),
        (5, "invalid", ["name_length", "name_characters", "secret"], None, None, False),
        (6, "invalid", ["name_length"], None, None, False),
    ]
    registry_df = read_stored_registry(spark, output)
    *provided_secret_rows, generated_secret_row = collect_sorted_rows(
        registry_df, "client_id", "client_name", "totp_secret"
    )
    assert provided_secret_rows == [(1, "Old", "SECRET22"), (2, "old", "OWN2")]
    assert generated_secret_row[:2] == (3, "New One") and re.fullmatch(
        "[A-Z2-7]{32}", generated_secret_row[2]
    )


def test_log_replay_matches_sequential_reference(spark, output):
    rng = random.Random(8)
    names = [f"n{i}" for i in range(120)]
    log = [
        make_request(
            request_id,
            rng.choice(
                ["create", "import_qr", "delete", "new_code", "new_code", "get"]
            ),
            rng.choice(["", "", "", " ", "!"]) + rng.choice(names),
            second=rng.randrange(1, 30),
            given_secret=rng.choice([None, "GOOD", "bad"]),
            qr_text=rng.choice(["otpauth://totp/x?secret=GOOD", "GOOD", "bad"]),
        )
        for request_id in range(900)
    ]
    expected = {name: [naive_datetime("2024-01-01"), None, None] for name in names[:60]}
    for entry in sorted(
        log, key=lambda entry: (entry["requested_at"], entry["request_id"])
    ):
        name, requested_at = entry["client_name"], entry["requested_at"].replace(
            tzinfo=None
        )
        secret_by_endpoint = {
            "create": entry["given_secret"],
            "import_qr": entry["qr_text"],
        }
        if (
            secret_by_endpoint.get(entry["endpoint"], "bad") != "bad"
            and "!" not in name
        ):
            expected.setdefault(name.strip(), [requested_at, entry["request_id"], None])
        elif entry["endpoint"] == "delete":
            expected.pop(name, None)
        elif entry["endpoint"] == "new_code" and name in expected:
            expected[name][2] = requested_at

    duplicated_log_df = make_input_table(spark, "otp_requests", log + log)
    replayed_df = clients.replay_log(
        make_registry_df(spark, *names[:60]), duplicated_log_df, output
    )
    clients_by_recency = sorted(
        sorted(expected.items()), key=lambda client: client[1][0], reverse=True
    )
    expected_rows = [
        (name, *fields, rank)
        for rank, (name, fields) in enumerate(clients_by_recency, 1)
    ]
    assert collect_sorted_rows(clients.rank_by_recency(replayed_df)) == sorted(
        expected_rows
    )
    ids, secrets = zip(*collect_sorted_rows(replayed_df, "client_id", "totp_secret"))
    assert len(set(ids)) == len(expected_rows) and all(secrets)


def test_update_last_used_is_monotonic_and_idempotent(spark, output):
    requests = [
        make_request(1, "new_code", "a", 5),
        make_request(2, "new_code", "a", 9),
        make_request(3, "get", "b"),
    ]
    log_df = make_input_table(spark, "otp_requests", requests)
    first_run_df = clients.update_last_used(
        make_registry_df(spark, "a", "b"), log_df, output
    )
    assert collect_sorted_rows(first_run_df, "uses", "changed") == [
        (0, False),
        (2, True),
    ]
    rows_after_first_run = collect_sorted_rows(read_stored_registry(spark, output))
    second_run_df = clients.update_last_used(
        read_stored_registry(spark, output), log_df.limit(1), output
    )
    assert collect_sorted_rows(second_run_df, "changed") == [(False,), (False,)]
    assert (
        collect_sorted_rows(read_stored_registry(spark, output)) == rows_after_first_run
    )


def reference_totp(secret: str | None, second: int) -> str | None:
    unpadded_secret = (secret or "").rstrip("=")
    try:
        key = base64.b32decode(unpadded_secret + "=" * (-len(unpadded_secret) % 8))
    except ValueError:
        return None
    digest = hmac.new(key, (second // 30).to_bytes(8), "sha1").hexdigest()
    offset = 2 * int(digest[-1], 16)
    return f"{int(digest[offset : offset + 8], 16) % 2**31:010d}"[-6:] if key else None


def test_sample_login_audit_matches_sequential_reference(spark, data_dir):
    registry = read_sample_rows(data_dir, "otp_registry")
    secrets = {row["client_name"]: row["totp_secret"] for row in registry}
    expected = set()
    for login in read_sample_rows(data_dir, "otp_requests"):
        if login["endpoint"] == "login":
            name = login["client_name"]
            second = int(login["requested_at"].timestamp())
            code = reference_totp(secrets.get(name), second)
            outcome = "match" if code == login["typed_code"] else "mismatch"
            outcome = (
                outcome
                if code
                else "bad_secret" if name in secrets else "unknown_client"
            )
            expected.add((login["request_id"], name, code, 30 - second % 30, outcome))
    actual = collect_sorted_rows(queries.one_time_code_audit(spark, data_dir))
    assert actual == sorted(expected)
    assert sum(row[-1] == "match" for row in actual) > len(actual) / 2


def test_sample_rate_limit_replay_matches_sequential_reference(spark, data_dir):
    requests = brute_force.to_rate_limit_requests(
        read_sample_rows(data_dir, "otp_requests")
    )
    expected = brute_force.rate_limit(requests, dt.timedelta(seconds=60))
    actual = collect_sorted_rows(queries.rate_limit_replay(spark, data_dir))
    assert [(row[0], row[2:]) for row in actual] == sorted(expected.items())
