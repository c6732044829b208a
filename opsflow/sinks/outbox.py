"""An outbox that queues messages for a remote service and tracks delivery attempts."""

import hashlib
from collections.abc import Callable, Iterator
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, pmod

from opsflow.sinks.store import Store

# Takes a message number and payload, and returns the HTTP response status.
Sender = Callable[[int, str], int]

MESSAGES_PER_BATCH = 1000

_RESPONSE_SCHEMA = pa.schema(
    {"message_no": pa.int64(), "status": pa.int32(), "error": pa.string()}
)
_DELIVERY_SCHEMA = (
    "message_no bigint, status int, error string, delivered boolean, run_no int"
)

# Keep row groups small: payloads can be megabytes each, and Spark reads thousands of rows at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class Outbox:
    """A write-once set of numbered messages that are retried on each run until accepted.

    Delivery is at-least-once. A task that fails after sending resends its messages on retry, so
    receivers should deduplicate by message number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def fill(self, messages_df: DataFrame, **side_tables: DataFrame) -> None:
        """Write messages (with `message_no` and `payload`) and any side tables in one commit."""
        if self.store.commits_of("messages"):
            raise FileExistsError(
                f"the outbox {self.store.path} already holds a mailing"
            )
        with self.store.commit() as commit:
            commit.write(
                "messages", messages_df, parquet_options=_SMALL_ROW_GROUP_OPTIONS
            )
            for table, df in side_tables.items():
                commit.write(table, df)

    def messages(self) -> DataFrame:
        """Return the stored messages."""
        return self.store.read_latest("messages")

    def deliver(
        self,
        send: Sender,
        success_statuses: range = range(400),
        wave: int = MESSAGES_PER_BATCH,
    ) -> None:
        """Send all messages not yet marked as delivered, and record each response.

        `send` runs on the executors. Exceptions and statuses outside `success_statuses` do not
        block other messages. Responses are committed in batches of `wave` consecutive message
        numbers, so an interrupted job resends at most one batch.
        """

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                responses = [
                    _try_send(send, **message) for message in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(responses, _RESPONSE_SCHEMA)

        history_df = self.deliveries()
        pending_df = self.messages().join(
            history_df.filter("delivered"), "message_no", "left_anti"
        )
        delivery_columns = {
            "delivered": col("status")
            .between(success_statuses[0], success_statuses[-1])
            .eqNullSafe(True),
            "run_no": lit((history_df.agg(F.max("run_no")).first()[0] or 0) + 1),
        }
        message_no = col("message_no")
        for (batch_start,) in sorted(
            pending_df.select(message_no - pmod(message_no, wave)).distinct().collect()
        ):
            batch_df = pending_df.filter(
                message_no.between(batch_start, batch_start + wave - 1)
            ).select(message_no, "payload")
            responses_df = batch_df.mapInArrow(
                send_partition, "message_no bigint, status int, error string"
            )
            with self.store.commit() as commit:
                commit.append("deliveries", responses_df.withColumns(delivery_columns))

    def deliveries(self) -> DataFrame:
        """Return the delivery attempts, with one row per message sent in each run."""
        return self.store.read_all("deliveries", _DELIVERY_SCHEMA)

    def status(self) -> DataFrame:
        """Return messages without payloads, adding `runs_sent`, `last_status` and `delivered`."""
        summary_df = (
            self.deliveries()
            .groupBy("message_no")
            .agg(
                count("*").cast("int").alias("runs_sent"),
                max_by("status", "run_no").alias("last_status"),
                bool_or("delivered").alias("delivered"),
            )
        )
        joined_df = (
            self.messages().drop("payload").join(summary_df, "message_no", "left")
        )
        return joined_df.fillna({"runs_sent": 0, "delivered": False})


def http_sender(url: str, timeout_seconds: float = 60) -> Sender:
    """Return a sender that POSTs each payload as JSON with a deterministic idempotency key."""

    def post(message_no: int, payload: str) -> int:
        body = payload.encode()
        idempotency_key = f"{message_no}-{hashlib.sha256(body).hexdigest()[:16]}"
        request = Request(
            url,
            body,
            {"Content-Type": "application/json", "Idempotency-Key": idempotency_key},
        )
        try:
            with urlopen(request, timeout=timeout_seconds) as response:
                return response.status
        except HTTPError as error:
            return error.code

    return post


def _try_send(send: Sender, message_no: int, payload: str) -> dict:
    try:
        return {"message_no": message_no, "status": int(send(message_no, payload))}
    except Exception as error:
        return {"message_no": message_no, "error": repr(error)}
