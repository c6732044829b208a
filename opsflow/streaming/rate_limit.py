"""Sliding-window rate limiting for a live request stream."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from opsflow.operators.rate_limit import apply_rate_limit
from opsflow.plans.registry.requests import WINDOW_SECONDS, with_rate_limits
from opsflow.sinks.store import Commit
from opsflow.storage import scratch_scope
from opsflow.streaming.deduplication import first_arrivals
from opsflow.streaming.job import StreamJob

MAX_DELAY = dt.timedelta(minutes=10)

_RETAINED_STATE_VERSIONS = 2

_REQUEST_COLUMNS = ["request_id", "key", "requested_at", "max_requests"]
_REQUEST_SCHEMA = (
    "request_id bigint, key string, requested_at timestamp, max_requests int"
)
_PENDING_SCHEMA = f"{_REQUEST_SCHEMA}, logged_at timestamp"
_DECISION_SCHEMA = f"{_REQUEST_SCHEMA}, decision string"


class RateLimiter(StreamJob):
    """Rate-limits requests in event-time order from a stream read in `logged_at` order.

    A request is buffered until the watermark (latest `logged_at` minus `MAX_DELAY`) passes it,
    after which no earlier request can arrive on time. Requests logged more than `MAX_DELAY` after
    they were made are 'late' and do not affect others. Duplicates are ignored. A request logged on
    time whose file arrives after later requests were decided is reported as 'out_of_order'.

    State is committed with each batch's decisions in two tables: `waiting` (pending requests) and
    `recent` (recently admitted requests). Idle IP addresses appear in neither. Unlike per-key
    state, tables let a batch spread a hot key across many tasks.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.store.commits_of("finished"):
            raise RuntimeError(f"the stream at {self.store.path} has been finished")
        hour = floor(unix_seconds("requested_at") / 3600).alias("hour")
        return with_rate_limits(stream_df).select(*_REQUEST_COLUMNS, "logged_at", hour)

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        pending_df = self.store.read_latest("waiting", _PENDING_SCHEMA)
        new_df = first_arrivals(batch_df, commit, key="request_id", scope="hour")
        new_df = new_df.select(pending_df.columns)
        is_behind_watermark = (
            col("requested_at") < _max_logged_at(pending_df) - MAX_DELAY
        )
        is_out_of_order = (is_behind_watermark & ~_is_late()).eqNullSafe(True)
        buffered_df = pending_df.union(new_df.filter(~is_out_of_order))
        max_log_time = _max_logged_at(buffered_df)
        watermark = max_log_time - MAX_DELAY
        # Keep rows with the latest log time pending so the next batch can recover the watermark.
        is_ready = (col("requested_at") < watermark) & (col("logged_at") < max_log_time)

        out_of_order_df = new_df.filter(is_out_of_order).selectExpr(
            *_REQUEST_COLUMNS, "'out_of_order'"
        )
        decisions_df = commit.append(
            "decisions",
            self._decide(buffered_df.filter(is_ready)).union(out_of_order_df),
        )
        admitted_df = (
            decisions_df.filter("decision = 'admitted'")
            .select(*_REQUEST_COLUMNS)
            .union(self._recent())
        )
        is_in_window = col("requested_at") > watermark - dt.timedelta(
            seconds=WINDOW_SECONDS
        )
        commit.write("recent", admitted_df.filter(is_in_window))
        commit.write("waiting", buffered_df.filter(~is_ready))

    def committed(self, commit: Commit) -> None:
        for table in ("recent", "waiting"):
            self.store.keep_newest(table, _RETAINED_STATE_VERSIONS)

    def finish(self) -> None:
        """Flush decisions for all pending requests. The stream cannot be resumed afterwards."""
        if self.store.commits_of("finished"):
            return
        with scratch_scope(self.store.spark), self.store.commit() as commit:
            commit.append(
                "decisions",
                self._decide(self.store.read_latest("waiting", _PENDING_SCHEMA)),
            )
            commit.write(
                "finished", self.store.spark.sql("SELECT now() AS finished_at")
            )

    def decisions(self) -> DataFrame:
        """Return the decisions so far: 'admitted', 'rejected', 'late' or 'out_of_order'."""
        decisions_df = self.store.read_all("decisions", _DECISION_SCHEMA)
        return decisions_df.selectExpr("request_id", "key AS client_ip", "decision")

    def _recent(self) -> DataFrame:
        return self.store.read_latest("recent", _REQUEST_SCHEMA)

    def _decide(self, ready_df: DataFrame) -> DataFrame:
        # Recent requests are replayed with less history than before, so all are admitted again.
        recent_df = self._recent()
        replay_df = recent_df.union(
            ready_df.filter(~_is_late()).select(*_REQUEST_COLUMNS)
        )
        decisions_df = apply_rate_limit(replay_df, WINDOW_SECONDS).join(
            recent_df, "request_id", "left_anti"
        )
        on_time_df = decisions_df.selectExpr(
            *_REQUEST_COLUMNS, "if(admitted, 'admitted', 'rejected') AS decision"
        )
        return on_time_df.union(
            ready_df.filter(_is_late()).selectExpr(*_REQUEST_COLUMNS, "'late'")
        )


def _max_logged_at(requests_df: DataFrame) -> Column:
    (max_micros,) = requests_df.agg(F.max(unix_micros("logged_at"))).first()
    return timestamp_micros(lit(max_micros))


def _is_late() -> Column:
    return col("logged_at") > col("requested_at") + MAX_DELAY
