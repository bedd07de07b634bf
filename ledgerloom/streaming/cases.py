"""Sessionize streaming fraud alerts into cases, so that a burst from one sender is investigated once."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    percentile,
    session_window,
    struct,
    when,
)

from ledgerloom.functions.clock import step_to_time, step_as_long
from ledgerloom.functions.measures import (
    fraud_aggregates,
    null_as_false,
    all_not_null,
    sum_columns,
)
from ledgerloom.operators.fraud import is_suspicious
from ledgerloom.plans.scratch import save
from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.streaming.job import ForeachBatchJob

TOTALS_SCHEMA = "alert_count long, total_amount double, fraud_count long"
CASE_SCHEMA = f"customerId string, first_step int, last_step int, {TOTALS_SCHEMA}"
TOTAL_COLUMNS = ("alert_count", "total_amount", "fraud_count")


class FraudCaseStream(ForeachBatchJob):
    """Writes each of a sender's cases once, when it closes under the triage policy.

    All messages advance event time, not just alerts. Event time is the maximum step in the batch, excluding
    outliers more than `max_lead_steps` past the batch's median step. It is not persisted between batches, so a
    batch containing only outliers can at worst close the open cases early.

    Late alerts are never dropped. They extend an open case, merge two open cases or start a new one.
    """

    name = "closed_fraud_cases"

    @cached_property
    def closed(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/closed", CASE_SCHEMA)

    @cached_property
    def open_hours(self) -> BatchLog:
        """Per-batch snapshots of the alerts in open cases, aggregated by sender and hour."""
        return BatchLog(
            self.spark,
            f"{self.path}/open",
            f"customerId string, step int, {TOTALS_SCHEMA}",
        )

    def transform(self, transactions: DataFrame) -> DataFrame:
        is_alert = null_as_false(is_suspicious(self.policies.fraud))
        sender = when(is_alert, col("nameOrig")).alias("customerId")
        return transactions.filter(all_not_null("step")).select(
            is_alert.alias("alert"), sender, "step", "amount", "isFraud"
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        triage = self.policies.triage
        hourly_totals = save(
            batch_df.groupBy("alert", "customerId", "step").agg(
                *fraud_aggregates("alert_count")
            ),
            median_step=percentile("step", 0.5, col("alert_count")),
        )
        is_within_max_lead = (
            col("step")
            <= lit(hourly_totals.metrics["median_step"]) + triage.max_lead_steps
        )
        current_step = (
            hourly_totals.rows.filter(is_within_max_lead).agg(F.max("step")).first()[0]
        )
        is_closed = null_as_false(
            step_as_long("last_step")
            + triage.case_quiet_steps
            + triage.case_lateness_steps
            <= current_step
        )

        previous_state = self.open_hours.read_batches(
            [batch_id - 1] if batch_id else []
        )
        cases = (
            previous_state.unionByName(hourly_totals.rows.filter("alert").drop("alert"))
            .groupBy("customerId", "step")
            .agg(*sum_columns(*TOTAL_COLUMNS))
            .groupBy(
                "customerId",
                session_window(
                    step_to_time(col("step")), f"{triage.case_quiet_steps} hours"
                ),
            )
            .agg(
                F.min("step").alias("first_step"),
                F.max("step").alias("last_step"),
                *sum_columns(*TOTAL_COLUMNS),
                collect_list(struct("step", *TOTAL_COLUMNS)).alias("hours"),
            )
        )
        self.closed.write_if_any(batch_id, cases.filter(is_closed))
        self.open_hours.write(
            batch_id,
            cases.filter(~is_closed).select("customerId", inline("hours")),
            temporary=True,
        )
        self.open_hours.expire(before=batch_id - 1)
        hourly_totals.discard()

    def result(self) -> DataFrame:
        return self.closed.read().drop("batch_id")
