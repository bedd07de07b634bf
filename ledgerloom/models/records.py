"""Point-in-time snapshots of each account's history as sender and receiver, taken at the start of a week.

A snapshot excludes its own week, so a transaction's label cannot leak into its features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    isnotnull,
    least,
    lit,
    posexplode,
    rint,
    struct,
    when,
)

from ledgerloom.functions.clock import step_as_long
from ledgerloom.functions.measures import is_fraud, safe_log1p, all_not_null
from ledgerloom.plans.skew import HotKeys
from ledgerloom.rules import WEEK_STEPS

LAST_WEEK, AFTERWARDS = 0, 1
ROLES = {"nameOrig": "sender", "nameDest": "receiver"}
# All values above roughly 40 billion fall into the top bucket.
MAX_LOG_BUCKET = 25.0


def log_bucket(value: Column) -> Column:
    """Bucket an amount or count by rounding ln(1 + value). Null maps to 0 and NaN to the top bucket."""
    return least(rint(safe_log1p(value)), lit(MAX_LOG_BUCKET))


def week_index(latest_step: int) -> Column:
    """Return each row's week relative to `latest_step`.

    The week ending at `latest_step` is `LAST_WEEK`, earlier weeks are negative, and later or null steps are `AFTERWARDS`.
    """
    return least(ceil((step_as_long() - latest_step) / WEEK_STEPS), lit(AFTERWARDS))


def weekly_account_history(txn: DataFrame, latest_step: int) -> DataFrame:
    """Return a `record` struct of cumulative totals per `account` as of the start of each `week`.

    Covers every week in which the account is active, plus `LAST_WEEK` and `AFTERWARDS`.
    """
    is_sender = col("role") == 0
    is_receiver = col("role") == 1
    sent_bucket = when(is_sender & all_not_null("amount"), log_bucket(col("amount")))
    aggregates = {
        "sent": (F.sum, is_sender.cast("long")),
        "sent_frauds": (F.sum, (is_sender & is_fraud()).cast("long")),
        "received": (F.sum, is_receiver.cast("long")),
        "received_frauds": (F.sum, (is_receiver & is_fraud()).cast("long")),
        "amounts": (F.sum, isnotnull(sent_bucket).cast("long")),
        "band_total": (F.sum, sent_bucket),
        "top_band": (F.max, sent_bucket),
    }
    weekly_totals = (
        txn.select(
            "step",
            "amount",
            "isFraud",
            posexplode(array(*ROLES)).alias("role", "account"),
        )
        .filter(all_not_null("step", "account"))
        .groupBy("account", week_index(latest_step).alias("own_week"))
        .agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
        )
    )
    # Pre-aggregation limits each window partition to a few rows per week, even for high-volume accounts.
    prior_weeks = (
        Window.partitionBy("account")
        .orderBy("week")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_source_week = col("week") == col("own_week")
    running_totals = [
        agg_fn(when(is_source_week, col(name))).over(prior_weeks).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    ]
    return (
        weekly_totals.withColumn(
            "week",
            explode(array_union(array("own_week"), lit([LAST_WEEK, AFTERWARDS]))),
        )
        .select("account", "week", struct(*running_totals).alias("record"))
        .dropDuplicates(["account", "week"])
    )


def with_records(
    txn: DataFrame, records: DataFrame, week: Column, row_count: int | None = None
) -> DataFrame:
    """Left join the `sender` and `receiver` snapshots for the given week, checking `txn` for hot keys first."""
    txn_with_week = txn.withColumn("week", week)
    joined = txn_with_week
    for account_col, role in ROLES.items():
        role_history = records.select(
            col("account").alias(account_col), "week", col("record").alias(role)
        )
        joined = HotKeys.find(txn_with_week, [account_col, "week"], row_count).join(
            joined, role_history, "left"
        )
    return joined.select(*txn.columns, *ROLES.values())
