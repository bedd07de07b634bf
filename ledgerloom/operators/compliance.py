"""Transaction volume, amount and labelled fraud summaries by type, hour and account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, explode, lit, sequence, try_subtract

from ledgerloom.functions.clock import step_as_long
from ledgerloom.functions.measures import fraud_aggregates, percent, sum_columns
from ledgerloom.operators.periods import filter_trailing_window
from ledgerloom.plans.ordering import top_k_rows
from ledgerloom.plans.scratch import save
from ledgerloom.rules import WEEK_STEPS

SUMMARY_TOTALS = ("transaction_volume", "total_amount", "fraud_count")


def daily_summary(txn: DataFrame) -> DataFrame:
    """Aggregate totals per type and step. The report is produced daily, but its grain is hourly."""
    return txn.groupBy("type", "step").agg(*fraud_aggregates("transaction_volume"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summaries of disjoint sets of transactions."""
    return summaries.groupBy("type", "step").agg(*sum_columns(*SUMMARY_TOTALS))


def earliest_summary_rows(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k_rows(summary, [asc("step"), asc("type")], k)


def compliance_summary(
    txn: DataFrame, steps: int = WEEK_STEPS, as_of: int | None = None
) -> DataFrame:
    """Return totals and fraud rate per type for the window ending at `as_of`, sorted by type.

    `window_start_step` is not clamped, so it can be negative for a short history.
    """
    window_end = txn.agg(F.max("step")).scalar() if as_of is None else lit(as_of)
    return (
        filter_trailing_window(txn, steps, as_of)
        .groupBy("type")
        .agg(*fraud_aggregates("transaction_volume"))
        .withColumns(
            {
                "fraud_rate": percent("fraud_count", "transaction_volume"),
                "window_start_step": try_subtract(window_end, lit(steps - 1)),
                "window_end_step": window_end,
            }
        )
        .orderBy("type")
    )


def rolling_compliance(txn: DataFrame, steps: int = WEEK_STEPS) -> DataFrame:
    """Compute rolling compliance metrics as of every step that has a transaction.

    Each hourly total is exploded into the windows that contain it, so the cost after the first aggregation scales
    with the number of hours and types rather than the number of transactions.
    """
    hourly_totals = save(daily_summary(txn.filter(col("step").isNotNull()))).rows
    window_ends = hourly_totals.select(step_as_long().alias("end")).distinct()
    return (
        hourly_totals.withColumn(
            "end", explode(sequence(step_as_long(), step_as_long() + (steps - 1)))
        )
        .groupBy("end", "type")
        .agg(*sum_columns(*SUMMARY_TOTALS))
        .join(window_ends, "end")
        .select(
            col("end").cast("int").alias("window_end_step"),
            "type",
            (col("end") - (steps - 1)).try_cast("int").alias("window_start_step"),
            "transaction_volume",
            F.round("total_amount", 2).alias("total_amount"),
            "fraud_count",
            percent("fraud_count", "transaction_volume").alias("fraud_rate"),
        )
    )


def customer_fraud_summary(txn: DataFrame) -> DataFrame:
    """Return all-time totals and fraud rate for every sending account, including accounts without fraud."""
    return (
        txn.groupBy(col("nameOrig").alias("customerId"))
        .agg(*fraud_aggregates("transaction_count"))
        .withColumn("fraud_rate", percent("fraud_count", "transaction_count"))
    )
