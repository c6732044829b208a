"""Test that multi-batch streaming runs with restarts and a crash match single-batch results."""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from opsflow.sources.tables import stream_table
from opsflow.streaming import queries, sql
from opsflow.streaming.rate_limit import RateLimiter
from tests import brute_force
from tests.support import (
    make_input_table,
    collect_sorted_rows,
    read_sample_rows,
    utc,
)


def remove_last_checkpoint_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch is written."""
    commits_dir = Path(output, "_checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_with_restarts(
    spark, job_cls, output: str, landing_dir: Path, table_name: str, batches: list
):
    """Write each Arrow table to the landing directory and restart the job. Return the last job."""
    (landing_dir / f"{table_name}.parquet").mkdir()
    for batch_idx, batch in enumerate(batches):
        pq.write_table(
            batch, landing_dir / f"{table_name}.parquet" / f"{batch_idx}.parquet"
        )
        job = job_cls(spark, output)
        job.catch_up(stream_table(spark, str(landing_dir), table_name))
        if batch_idx == 0:
            remove_last_checkpoint_commit(output)
    return job


def expected_decisions(log: list[dict]) -> list[tuple]:
    late_rows = [
        row
        for row in log
        if row["logged_at"] - row["requested_at"] > dt.timedelta(minutes=10)
    ]
    on_time_requests = brute_force.to_rate_limit_requests(
        [row for row in log if row not in late_rows]
    )
    results = brute_force.rate_limit(on_time_requests, dt.timedelta(seconds=60))
    decisions = {
        request_id: "admitted" if is_admitted else "rejected"
        for request_id, (_, is_admitted) in results.items()
    }
    return sorted(
        {**decisions, **{row["request_id"]: "late" for row in late_rows}}.items()
    )


def test_sample_rate_limit_stream_matches_reference(spark, data_dir):
    actual = collect_sorted_rows(
        queries.rate_limit_stream(spark, data_dir), "request_id", "decision"
    )
    assert actual == expected_decisions(read_sample_rows(data_dir, "otp_requests"))


def test_rate_limiter_handles_bursts_and_duplicates_across_batches(
    spark, tmp_path, output
):
    rng, log = random.Random(6), []
    for request_id in range(1500):
        requested_at = utc("2024-01-01") + dt.timedelta(
            seconds=rng.randrange(2400) if request_id else 0
        )
        delay = dt.timedelta(seconds=rng.choice([0, 45, 600, 601]) if request_id else 0)
        row = {
            "request_id": request_id,
            "requested_at": requested_at,
            "logged_at": requested_at + delay,
            "client_ip": rng.choice(["busy", None]) if request_id else "idle",
            "endpoint": "token",
        }
        log += [row, row]
    log.sort(key=lambda row: row["logged_at"])
    arrow_table = make_input_table(spark, "otp_requests", log).toArrow()
    batches = [arrow_table.slice(offset, 751) for offset in range(0, len(log), 751)]

    job = run_with_restarts(
        spark, RateLimiter, output, tmp_path, "otp_requests", batches
    )
    assert 0 < job.decisions().count() < 1500
    assert set(collect_sorted_rows(job.store.read_latest("recent"), "key")) == {
        ("busy",),
        (None,),
    }
    job.finish()
    job.finish()
    assert collect_sorted_rows(
        job.decisions(), "request_id", "decision"
    ) == expected_decisions(log)


def test_rate_limiter_ignores_redelivered_rows_and_flags_out_of_order_requests(
    spark, tmp_path, output
):
    timestamps = [
        utc(f"2024-01-01 {time}") for time in ("10:00", "12:00", "11:00", "11:55")
    ]
    log = [
        (request_id, ts, ts, "address", "get")
        for request_id, ts in enumerate(timestamps)
    ]
    arrow_table = make_input_table(spark, "otp_requests", log).toArrow()
    job = run_with_restarts(
        spark,
        RateLimiter,
        output,
        tmp_path,
        "otp_requests",
        [arrow_table[:2], arrow_table],
    )
    job.finish()
    decisions = collect_sorted_rows(job.decisions(), "request_id", "decision")
    assert decisions == [
        (0, "admitted"),
        (1, "admitted"),
        (2, "out_of_order"),
        (3, "admitted"),
    ]
