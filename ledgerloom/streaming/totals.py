"""Materialized aggregates that are seeded from the history and updated incrementally from the topic.

Every message is counted, even if it is late, duplicated or already in the history, so start these jobs at the
topic offset where the history ends.
"""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.measures import sum_columns
from ledgerloom.graph.edges import edges_with_step_range, merge_edges
from ledgerloom.operators import risk
from ledgerloom.operators.compliance import daily_summary, merge_summaries
from ledgerloom.operators.periods import filter_trailing_window
from ledgerloom.sources.batch_log import BatchLog, RunningTotals
from ledgerloom.sources.history import read_history
from ledgerloom.streaming.job import ForeachBatchJob


class TotalsStream(ForeachBatchJob):
    """Adds each batch to `RunningTotals`. Results are independent of batch boundaries and batch replays."""

    inputs: tuple[str, ...]
    schema: str
    fold_every = 32

    @abstractmethod
    def summarize(self, txn_df: DataFrame) -> DataFrame:
        """Compute partial aggregates for the given transactions."""

    @abstractmethod
    def merge(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    @cached_property
    def totals(self) -> RunningTotals:
        return RunningTotals(
            self.spark, self.path, self.schema, self.merge, self.fold_every
        )

    def prepare(self) -> None:
        if self.totals.last_batch_id() is None:
            self.totals.seed(
                self.opening_totals(read_history(self.spark, self.at.history))
            )

    def opening_totals(self, history_df: DataFrame) -> DataFrame:
        return self.summarize(history_df)

    def transform(self, txn_df: DataFrame) -> DataFrame:
        return txn_df.select(*self.inputs)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(batch_id, self.summarize(batch_df))

    def result(self) -> DataFrame:
        return self.totals.read()


class SummaryStream(TotalsStream):
    """Maintains the summary by type and step. Late rows update the totals for their original step."""

    name = "live_daily_summary"
    inputs = ("type", "step", "amount", "isFraud")
    schema = "type string, step int, transaction_volume long, total_amount double, fraud_count long"
    fold_every = 1

    def summarize(self, txn_df: DataFrame) -> DataFrame:
        return daily_summary(txn_df)

    def merge(self, totals_df: DataFrame) -> DataFrame:
        return merge_summaries(totals_df)


class EdgeStream(TotalsStream):
    """Maintains the account graph, including the first and last step of each edge."""

    name = "live_account_edges"
    inputs = ("nameOrig", "nameDest", "step", "amount", "isFraud")
    schema = (
        "nameOrig string, nameDest string, transaction_count long, total_amount double, fraud_count long, "
        "first_step int, last_step int"
    )

    def summarize(self, txn_df: DataFrame) -> DataFrame:
        return edges_with_step_range(txn_df)

    def merge(self, totals_df: DataFrame) -> DataFrame:
        return merge_edges(totals_df)


class RiskStream(TotalsStream):
    """Maintains rolling risk scores, dropping expired activity and accounts with no rows in the window.

    A new maximum or a new latest step changes every score, so each batch rescores the whole stored window.
    """

    name = "live_risk_scores"
    interval = "1 hour"
    inputs = ("nameOrig", "nameDest", "step", "type", "amount", "isFraud")
    schema = (
        "customerId string, nameDest string, step int, row_count long, transfer_count long, "
        "transfer_amount double, cash_out_count long, fraud_count long"
    )

    @cached_property
    def scores(self) -> BatchLog:
        """A full score snapshot per batch. Readers use the latest one, so they never see a partial write."""
        return BatchLog(
            self.spark,
            f"{self.path}/scores",
            "customerId string, risk_score double, risk_tier string",
        )

    def summarize(self, txn_df: DataFrame) -> DataFrame:
        return risk.risk_activity(txn_df.filter(col("step").isNotNull()))

    def opening_totals(self, history_df: DataFrame) -> DataFrame:
        return self.summarize(
            filter_trailing_window(history_df, self.policies.risk.window_steps)
        )

    def merge(self, totals_df: DataFrame) -> DataFrame:
        recent_df = filter_trailing_window(totals_df, self.policies.risk.window_steps)
        return recent_df.groupBy("customerId", "nameDest", "step").agg(
            *sum_columns(*risk.ADDITIVE_METRICS)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        super().handle(batch_df, batch_id)
        if batch_id not in self.scores.batch_ids():
            self.scores.write(batch_id, self._rescore(), temporary=True)
            self.scores.expire(before=batch_id - 1)

    def result(self) -> DataFrame:
        versions = self.scores.batch_ids()
        return self.scores.read_batches(versions[-1:]) if versions else self._rescore()

    def _rescore(self) -> DataFrame:
        recent_df = filter_trailing_window(
            self.totals.parts(), self.policies.risk.window_steps
        )
        return risk.with_risk_scores(
            risk.account_factors(recent_df), self.policies.risk
        ).select(*risk.SCORE_COLUMNS)
