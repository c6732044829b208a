import csv
import datetime as dt
from http.client import BadStatusLine
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from opsflow.sinks.outbox import Outbox
from opsflow.sinks.store import Commit
from tests.support import collect_sorted_rows, table

EDGE_CASE_TEXTS = [
    "a\tb",
    'say "hi"',
    '"',
    " padded ",
    "two\nlines",
    "cr\r\nlf\r",
    "é😀",
    "\\",
    "#x",
]


def read_texts(folder: str, column: str) -> list[str]:
    texts = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            texts += [row[column] for row in csv.DictReader(file, delimiter="\t")]
    return texts


def test_outbox_continues_after_failures_and_retries_only_failed_messages(
    spark, output
):
    def flaky_send(message_no: int, payload: str) -> int:
        if message_no == 1:
            raise ConnectionError("refused")
        return int(payload)

    messages_df = table(
        spark, "message_no bigint, payload string", [(1, ""), (2, "400"), (3, "302")]
    )
    Outbox(spark, output).fill(messages_df)
    Outbox(spark, output).deliver(flaky_send)
    restarted = Outbox(spark, output)
    first_run_status = [(1, 1, None, False), (2, 1, 400, False), (3, 1, 302, True)]
    assert collect_sorted_rows(restarted.status()) == first_run_status
    restarted.deliver(lambda *_: 200)
    assert collect_sorted_rows(restarted.status()) == [
        (1, 2, 200, True),
        (2, 2, 200, True),
        (3, 1, 302, True),
    ]
    with pytest.raises(FileExistsError):
        restarted.fill(messages_df)


def test_delivery_status_survives_sender_errors_and_job_interruption(
    spark, output, monkeypatch
):
    def send_with_bad_status_line(message_no: int, payload: str) -> int:
        if message_no == 2:
            raise BadStatusLine("?")
        return 202

    def interrupt_second_batch(commit, name, df):
        if commit.store.commits_of(name):
            raise KeyboardInterrupt
        return original_append(commit, name, df)

    outbox = Outbox(spark, output)
    original_append = Commit.append
    outbox.fill(spark.range(1, 6).selectExpr("id AS message_no", "'[]' AS payload"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Commit, "append", interrupt_second_batch)
        outbox.deliver(send_with_bad_status_line, wave=4)
    outbox.deliver(lambda *_: 200, wave=4)
    statuses = [row[1:3] for row in collect_sorted_rows(outbox.status())]
    assert statuses == [(1, 202), (2, 200), (1, 202), (1, 200), (1, 200)]


def test_large_payloads_limit_rows_per_row_group(spark, output):
    one_mib_expr = (
        "array_join(transform(sequence(1, 16384), n -> sha2(id || ' ' || n, 256)), '')"
    )
    messages_df = spark.range(0, 30, 1, 1).selectExpr(
        "id AS message_no", f"{one_mib_expr} AS payload"
    )
    Outbox(spark, output).fill(messages_df)
    (metadata,) = map(pq.read_metadata, Path(output).rglob("*.parquet"))
    row_counts = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert sum(row_counts) == 30 and max(row_counts) <= 8
