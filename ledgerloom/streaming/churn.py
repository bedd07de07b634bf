"""Streaming churn alerts over sliding windows: provisional as rows arrive, or final once a window has closed."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.clock import utc_date
from ledgerloom.locations import CHURN_TOPIC
from ledgerloom.operators.churn import ALERT_COLUMNS, churn_alerts
from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.messages import encode_rows
from ledgerloom.sources.topics import LATEST
from ledgerloom.streaming.job import ForeachBatchJob, StreamJob
from ledgerloom.streaming.settings import (
    NO_EMPTY_BATCHES_CONF,
    SINGLE_STATEFUL_OPERATOR_CONF,
)

log = logging.getLogger(__name__)

ALERT_SCHEMA = "customerId string, window_start timestamp, window_end timestamp, signals string, signal_count int"


class ChurnStream(ForeachBatchJob):
    """Evaluates every open window updated by a batch, then writes and publishes the resulting alerts.

    Alerts are provisional: a window can alert in several batches, and later rows never retract an alert.
    Lateness is evaluated per window, so a late row may count in just one of its windows.
    """

    name = "churn_alerts"
    starting = LATEST
    output_mode = "update"
    stateful = True
    settings = SINGLE_STATEFUL_OPERATOR_CONF | NO_EMPTY_BATCHES_CONF

    @cached_property
    def alerts(self) -> BatchLog:
        return BatchLog(self.spark, self.path, f"batch_date date, {ALERT_SCHEMA}")

    def transform(self, transactions: DataFrame) -> DataFrame:
        return churn_alerts(
            transactions, self.policies.churn, batch_date=utc_date(F.max("msg_time"))
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the batch log first and publish from it, so the stateful plan runs only once.
        if self.alerts.write_if_any(batch_id, batch_df):
            stored_alerts = self.alerts.read_batches([batch_id]).select(*ALERT_COLUMNS)
            alert_count = self.at.topic(CHURN_TOPIC).publish(encode_rows(stored_alerts))
            log.info("Batch %d: %d churn alerts.", batch_id, alert_count)

    def result(self) -> DataFrame:
        """Return the alert log. `batch_date` is the UTC arrival date of the window's latest row at alert time."""
        return self.alerts.read().drop("batch_id")


class ChurnVerdictStream(StreamJob):
    """Writes one final alert per flagged account and window, when the window closes."""

    name = "churn_verdicts"
    starting = LATEST
    stateful = True
    settings = SINGLE_STATEFUL_OPERATOR_CONF

    def transform(self, transactions: DataFrame) -> DataFrame:
        return churn_alerts(transactions, self.policies.churn)

    def result(self) -> DataFrame:
        return self.spark.read.schema(ALERT_SCHEMA).parquet(self.path)
