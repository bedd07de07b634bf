"""Streaming detection of customers who become dormant, become severely dormant or reactivate."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit

from ledgerloom.functions.clock import utc_day
from ledgerloom.functions.measures import is_customer
from ledgerloom.functions.scoring import dormancy_severity
from ledgerloom.operators.dormancy import account_activity
from ledgerloom.plans.scratch import observe_metrics
from ledgerloom.sources.batch_log import SEED_BATCH_ID, BatchLog
from ledgerloom.sources.history import read_history
from ledgerloom.streaming.job import ForeachBatchJob

NOT_DORMANT = "Not Dormant"


class DormancyStream(ForeachBatchJob):
    """Records dormancy status changes as event time advances, with account state seeded from the history.

    Inactivity alone can change an account's status, so each batch writes a full snapshot of the account table. The
    snapshot also holds each account's activity before the batch, so changes can be detected with a simple filter.
    """

    name = "dormancy_changes"
    interval = "1 hour"

    @cached_property
    def accounts(self) -> BatchLog:
        """Snapshots of every sender's activity before and after each batch."""
        return BatchLog(
            self.spark,
            f"{self.path}/accounts",
            "customerId string, last_active_step int, transaction_count long, step_before int, count_before long",
        )

    @cached_property
    def changes(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.path}/log",
            "batch_date date, customerId string, old_status string, new_status string, last_active_step int",
        )

    def prepare(self) -> None:
        if not self.accounts.batch_ids():
            initial_activity = account_activity(
                read_history(self.spark, self.at.history)
            )
            baseline_columns = {
                "step_before": col("last_active_step"),
                "count_before": col("transaction_count"),
            }
            self.accounts.write(
                SEED_BATCH_ID, initial_activity.withColumns(baseline_columns)
            )

    def transform(self, transactions: DataFrame) -> DataFrame:
        arrival_day = utc_day(col("msg_time")).alias("arrival_day")
        return transactions.select(
            col("nameOrig").alias("customerId"), "step", arrival_day
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Both writes depend only on the batch and the previous snapshot, so replays are idempotent.
        accounts, observation = observe_metrics(
            _merge_account_activity(
                self.accounts.read_batches([batch_id - 1]), batch_df
            ),
            before=F.max("step_before"),
            after=F.max("last_active_step"),
            day=F.max("arrival_day"),
        )
        self.accounts.write(batch_id, accounts, temporary=True)
        metrics = observation.get
        status_columns = {
            "batch_date": date_from_unix_date(lit(metrics["day"])),
            "old_status": self._status(
                "count_before", "step_before", metrics["before"]
            ),
            "new_status": self._status(
                "transaction_count", "last_active_step", metrics["after"]
            ),
        }
        customers = (
            self.accounts.read_batches([batch_id])
            .filter(is_customer("customerId"))
            .withColumns(status_columns)
        )
        self.changes.write(
            batch_id, customers.filter(col("old_status") != col("new_status"))
        )
        self.accounts.expire(before=batch_id - 1)

    def result(self) -> DataFrame:
        """Return the change log. `batch_date` is the UTC arrival date of the batch's last message."""
        return self.changes.read().drop("batch_id")

    def _status(
        self, count_col: str, last_step_col: str, current_step: int | None
    ) -> Column:
        idle_steps = lit(current_step).cast("long") - col(last_step_col)
        return coalesce(
            dormancy_severity(col(count_col), idle_steps, self.policies.dormancy),
            lit(NOT_DORMANT),
        )


def _merge_account_activity(accounts: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Upsert `batch_df` (one row per transaction) into the account activity, returning one row per account."""
    return (
        accounts.unionByName(batch_df, allowMissingColumns=True)
        .groupBy("customerId")
        .agg(
            F.max(coalesce("last_active_step", "step")).alias("last_active_step"),
            F.sum(coalesce("transaction_count", lit(1))).alias("transaction_count"),
            F.max("last_active_step").alias("step_before"),
            F.sum("transaction_count").alias("count_before"),
            F.max("arrival_day").alias("arrival_day"),
        )
    )
