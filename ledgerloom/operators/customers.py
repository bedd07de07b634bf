"""Views that combine customer profiles with transaction metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    max_by,
    posexplode,
    stddev,
    struct,
    try_divide,
    when,
)

from ledgerloom.functions.clock import step_to_day
from ledgerloom.functions.measures import (
    is_customer,
    percent,
    all_not_null,
    sum_columns,
)
from ledgerloom.functions.scoring import dormancy_severity
from ledgerloom.operators.churn import churn_alerts
from ledgerloom.operators.lifetime_value import (
    account_metrics,
    clv_scores,
    product_totals,
    with_value_scores,
)
from ledgerloom.operators.periods import filter_trailing_window
from ledgerloom.operators.risk import risk_scores
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import lookup_join
from ledgerloom.rules import WEEK_STEPS, Policies


def account_summary(txn: DataFrame, policies: Policies = Policies()) -> DataFrame:
    """Return one row per sender with its totals, CLV and risk scores and tiers, and dormancy `severity`.

    Lifetime value, fraud totals and dormancy share a single scan of the history. Risk scoring scans only the
    latest window.
    """
    clv = with_value_scores(
        account_metrics(product_totals(txn), *sum_columns("fraud_count")),
        policies.value,
    )
    severity = dormancy_severity(
        col("transaction_count"), col("idle_steps"), policies.dormancy
    )
    return (
        _join_accounts_null_safe(clv, risk_scores(txn, policies.risk))
        .withColumn("severity", when(is_customer("customerId"), severity))
        .withColumnRenamed("total_transaction_amount", "total_amount")
    )


def customer_360(
    profiles: DataFrame,
    txn: DataFrame,
    policies: Policies = Policies(),
    attributes: Sequence[str] = ("name", "segment", "balance"),
) -> DataFrame:
    """Return one row per profile with its `attributes`, scores, fraud totals, dormancy and churn alert count.

    Senders without a profile are excluded, but still contribute to the maxima used to normalize scores.
    """
    summary_columns = (
        "risk_score",
        "risk_tier",
        "clv_score",
        "clv_tier",
        "transaction_count",
        "total_amount",
        "fraud_count",
        "severity",
    )
    summary = account_summary(txn, policies).select("customerId", *summary_columns)
    churn = (
        churn_alerts(txn, policies.churn)
        .groupBy("customerId")
        .agg(count("*").alias("churn_alert_windows"))
    )
    customers = _join_accounts_null_safe(
        _join_accounts_null_safe(profiles.select("customerId", *attributes), summary),
        churn,
    )
    return customers.fillna(
        0, ["transaction_count", "fraud_count", "churn_alert_windows"]
    )


def retention_watchlist(
    profiles: DataFrame,
    history: DataFrame,
    recent_txn: DataFrame,
    policies: Policies = Policies(),
) -> DataFrame:
    """Return accounts in the upper lifetime value tiers of `history` that have churn alerts in `recent_txn`."""
    upper_tier = clv_scores(history, policies.value).filter(
        col("clv_tier").isin("High Value", "Growth Potential")
    )
    alerts = churn_alerts(recent_txn.filter(all_not_null("nameOrig")), policies.churn)
    alert_summary = alerts.groupBy("customerId").agg(
        count("*").alias("alert_windows"),
        F.max("window_start").alias("last_window_start"),
        max_by("signals", "window_start").alias("last_signals"),
    )
    return (
        _join_accounts_null_safe(upper_tier, alert_summary, "inner")
        .join(profiles, "customerId", "left")
        .select(
            "customerId",
            "name",
            "segment",
            "clv_score",
            "clv_tier",
            *alert_summary.columns[1:]
        )
    )


def profile_coverage_gaps(profiles: DataFrame, txn: DataFrame) -> DataFrame:
    """Find sending customers with no profile (NO_PROFILE) and profiles with no outgoing transactions (NO_ACTIVITY)."""
    parties = txn.select(
        posexplode(array("nameOrig", "nameDest")).alias("received_count", "customerId")
    )
    parties = parties.withColumns(
        {"sent_count": 1 - col("received_count"), "on_file": lit(0)}
    )
    profile_rows = profiles.select(
        lit(0).alias("received_count"), "customerId", lit(0), lit(1)
    )
    is_missing_profile = (
        (col("on_file") == 0) & (col("sent_count") > 0) & is_customer("customerId")
    )
    is_inactive_profile = (col("on_file") > 0) & (col("sent_count") == 0)
    gap_type = when(is_missing_profile, "NO_PROFILE").when(
        is_inactive_profile, "NO_ACTIVITY"
    )
    return (
        parties.union(profile_rows)
        .groupBy("customerId")
        .agg(*sum_columns("sent_count", "received_count", "on_file"))
        .filter(is_missing_profile | is_inactive_profile)
        .select("customerId", gap_type.alias("gap"), "sent_count", "received_count")
    )


def peer_group_deviation(
    profiles: DataFrame, txn: DataFrame, steps: int = WEEK_STEPS
) -> DataFrame:
    """Compare each customer's outgoing total in the latest window with peers in the same segment and region.

    Only profiles with a positive total are included. `deviation` is the z-score of the log total, and is null when
    the peer group has no variance. `typical_amount` is the peer group's geometric mean.
    """
    by_sender = filter_trailing_window(txn, steps).groupBy(
        col("nameOrig").alias("customerId")
    )
    totals = by_sender.agg(F.round(F.sum("amount"), 2).alias("total_amount")).filter(
        col("total_amount") > 0
    )
    # Use a struct join key so that groups with a null segment or region still match.
    peer_groups = profiles.select(
        "customerId", struct("segment", "address.region").alias("peers")
    )
    customers = save(totals.join(peer_groups, "customerId")).rows
    log_amount = log("total_amount")
    peer_stats = customers.groupBy("peers").agg(
        count("*").alias("peer_count"),
        avg(log_amount).alias("mean"),
        stddev(log_amount).alias("spread"),
    )
    return lookup_join(customers, save(peer_stats), ["peers"]).select(
        "customerId",
        "peers.*",
        "total_amount",
        "peer_count",
        exp("mean").alias("typical_amount"),
        try_divide(log_amount - col("mean"), "spread").alias("deviation"),
    )


def cohort_retention(txn: DataFrame) -> DataFrame:
    """Compute daily retention for customer cohorts, defined by the day of their first outgoing transaction.

    Both windows run over aggregates with at most one row per day in each partition.
    """
    cohort_day = F.min("day").over(Window.partitionBy("nameOrig"))
    return (
        txn.filter(is_customer() & col("step").isNotNull())
        .select("nameOrig", step_to_day(col("step")).alias("day"))
        .distinct()
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", (col("day") - col("cohort_day")).alias("day_offset"))
        .agg(count("*").alias("active_accounts"))
        .withColumn(
            "cohort_size",
            F.max("active_accounts").over(Window.partitionBy("cohort_day")),
        )
        .withColumn("retained_percent", percent("active_accounts", "cohort_size"))
    )


def _join_accounts_null_safe(
    left: DataFrame, right: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames with one row per `customerId`, using null-safe equality on that key.

    A plain equi-join would also push an IS NOT NULL filter down into the scores, which would prevent them from
    sharing a scan with their maxima.
    """
    join_condition = col("customerId").eqNullSafe(col("matched"))
    return left.join(
        right.withColumnRenamed("customerId", "matched"), join_condition, how
    ).drop("matched")
