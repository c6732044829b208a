import datetime as dt
import random

import pytest

from opsflow.operators.rate_limit import apply_rate_limit
from tests import brute_force
from tests.support import collect_sorted_rows, settings, table, utc

SCHEMA = "key string, requested_at timestamp, request_id bigint, max_requests int"
START = utc("2024-01-01")


def run_rate_limit(spark, requests: list[tuple]) -> dict:
    decisions_df = apply_rate_limit(table(spark, SCHEMA, requests), window_seconds=60)
    rows = collect_sorted_rows(
        decisions_df, "request_id", "recent_admitted", "admitted"
    )
    return {
        request_id: (recent_admitted, admitted)
        for request_id, recent_admitted, admitted in rows
    }


def test_window_is_half_open_and_excludes_rejected_requests(spark):
    seconds = (0, 1, 59, 60, 61)
    decisions = run_rate_limit(
        spark, [("a", START + dt.timedelta(seconds=s), s, 2) for s in seconds]
    )
    assert [second for second in seconds if not decisions[second][1]] == [59]


def test_handles_empty_input(spark):
    assert run_rate_limit(spark, []) == {}


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("hot_key", ["gateway", None])
@pytest.mark.parametrize(
    "gaps",
    [(0,), (0, 1, 2), (0, 0, 0, 1, 20), (5, 30), (0,) * 40 + (200,)],
    ids=["tied", "saturated", "bursty", "calm", "floods"],
)
def test_hot_key_spanning_partitions_matches_brute_force(spark, hot_key, gaps):
    rng = random.Random(5)
    requested_at = START
    requests = []
    for request_id in rng.sample(range(2500), 2500):
        requested_at += dt.timedelta(seconds=rng.choice(gaps))
        key = hot_key if rng.random() < 0.8 else rng.choice(["", "a", "z"])
        requests.append((key, requested_at, request_id, rng.choice([4, 9, 9, 9])))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        decisions = run_rate_limit(spark, requests)
    assert decisions == brute_force.rate_limit(requests, dt.timedelta(seconds=60))
