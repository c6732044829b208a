"""Incremental daily spend aggregation over a stream of billing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.plans.costs.ledger import ledger_rows
from opsflow.plans.costs.reports import (
    TOTAL,
    newest_run_per_day,
    service_totals_per_run,
)
from opsflow.sinks.store import Commit, MergedTable
from opsflow.streaming.deduplication import first_arrivals
from opsflow.streaming.job import StreamJob

_GROUP_KEY = ("account_id", "time_period", "service", "run_timestamp")
_TOTALS_SCHEMA = f"""account_id string, time_period date, service string, run_timestamp bigint,
              total_amount {TOTAL}"""


class DailySpend(StreamJob):
    """Maintains amortized spend per account, day and service, using each day's latest run.

    Pages are deduplicated no matter how late they are redelivered. A page from an older run
    has no effect once a newer run has reported the same days.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._totals = MergedTable(
            self.store, "totals", _TOTALS_SCHEMA, _sum_latest_runs
        )

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        new_pages_df = first_arrivals(
            batch_df, commit, key="response_id", scope="run_timestamp"
        )
        self._totals.update(commit, service_totals_per_run(ledger_rows(new_pages_df)))

    def spend(self) -> DataFrame:
        """Return the current daily spend totals."""
        # A null total is stored for a run that reported a day without any amortized cost.
        return self._totals.read().dropna(subset="total_amount")


def _sum_latest_runs(totals: DataFrame) -> DataFrame:
    total_amount = F.sum("total_amount").alias("total_amount")
    return newest_run_per_day(totals).groupBy(*_GROUP_KEY).agg(total_amount)
