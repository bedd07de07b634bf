"""Fraud investigation support: alert enrichment, case grouping and compromised merchant detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log,
    try_divide,
    when,
)

from ledgerloom.functions.clock import step_as_long
from ledgerloom.functions.measures import (
    fraud_aggregates,
    null_as_false,
    is_fraud,
    all_not_null,
    sum_columns,
)
from ledgerloom.operators.fraud import flag_fraud
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import HotKeys, lookup_join
from ledgerloom.rules import WEEK_STEPS, FraudRule, TriagePolicy
from ledgerloom.schema import DEBIT, PAYMENT


def fraud_alert_context(
    txn: DataFrame, rule: FraudRule = FraudRule(), steps: int = WEEK_STEPS
) -> DataFrame:
    """Enrich each alert with its sender's activity in the preceding `steps` and whether the receiver was known.

    The window runs only over hourly totals of alerted senders, so each partition has at most one row per hour of
    history, and alerts are never joined to individual transactions.
    """
    alerts = save(
        flag_fraud(txn, rule).select("step", "type", "amount", "nameOrig", "nameDest")
    )
    alerted_senders = save(alerts.rows.select("nameOrig").distinct())
    sender_txn = txn.filter(all_not_null("nameOrig", "step")).select(
        "nameOrig", "nameDest", "step", "amount"
    )
    sender_txn = lookup_join(sender_txn, alerted_senders, ["nameOrig"], "semi")

    lookback = (
        Window.partitionBy("nameOrig").orderBy(step_as_long()).rangeBetween(-steps, -1)
    )
    prior_stats = (
        sender_txn.groupBy("nameOrig", "step")
        .agg(
            count("*").alias("sent"),
            count("amount").alias("priced"),
            F.sum("amount").alias("total"),
        )
        .select(
            "nameOrig",
            "step",
            F.sum("sent").over(lookback).alias("prior_count"),
            try_divide(
                F.sum("total").over(lookback), F.sum("priced").over(lookback)
            ).alias("prior_avg_amount"),
        )
    )
    first_contacts = sender_txn.groupBy("nameOrig", "nameDest").agg(
        F.min("step").alias("first_contact")
    )

    step_hot_keys = HotKeys.find(alerts.rows, ["nameOrig", "step"], alerts.count)
    receiver_hot_keys = HotKeys.find(
        alerts.rows, ["nameOrig", "nameDest"], alerts.count
    )
    return receiver_hot_keys.join(
        step_hot_keys.join(alerts.rows, prior_stats, "left"), first_contacts, "left"
    ).select(
        *alerts.rows.columns,
        coalesce("prior_count", lit(0)).alias("prior_count"),
        "prior_avg_amount",
        null_as_false(col("first_contact") < col("step")).alias("known_receiver"),
    )


def fraud_cases(
    txn: DataFrame, rule: FraudRule = FraudRule(), triage: TriagePolicy = TriagePolicy()
) -> DataFrame:
    """Sessionize each sender's alerts into cases, so that a burst is investigated once. Every alert is in one case.

    A sender's alerts with a null step form a separate case. The window runs over hourly totals, so a sender's
    alerts in the same hour contribute a single row.
    """
    customer_window = Window.partitionBy("customerId").orderBy("step")
    is_same_case = null_as_false(
        step_as_long() - lag("step").over(customer_window) <= triage.case_quiet_steps
    )
    return (
        flag_fraud(txn, rule)
        .groupBy(col("nameOrig").alias("customerId"), "step")
        .agg(*fraud_aggregates("alert_count"))
        .withColumn("case_no", count_if(~is_same_case).over(customer_window))
        .groupBy("customerId", "case_no")
        .agg(
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            *sum_columns("alert_count", "total_amount", "fraud_count"),
        )
    )


def compromised_merchants(
    txn: DataFrame, steps: int = WEEK_STEPS, significance: float = 0.05
) -> DataFrame:
    """Find merchants paid by more fraud victims than expected in the `steps` before their first labelled fraud.

    A merchant is any receiver of a payment or a debit. `expected_victims` is its payer count times the overall victim
    rate. `p_value` is the Chernoff bound on the binomial tail, Bonferroni-corrected for the number of merchants.
    Only merchants with a `p_value` of at most `significance` are returned, most significant first.
    """
    victims = save(
        txn.filter(is_fraud())
        .groupBy("nameOrig")
        .agg(F.min("step").alias("first_fraud"))
    )
    purchases = (
        txn.filter(col("type").isin(PAYMENT, DEBIT))
        .select("nameOrig", "nameDest", "step")
        .dropna()
    )
    in_lookback = (col("first_fraud") - step_as_long()).between(1, steps)
    merchants = save(
        lookup_join(purchases, victims, ["nameOrig"], "left")
        .groupBy("nameOrig", col("nameDest").alias("merchant"))
        .agg(F.max(in_lookback).alias("victim"))
        .groupBy("merchant")
        .agg(count("*").alias("payer_count"), count_if("victim").alias("victim_count")),
        victim_share=try_divide(F.sum("victim_count"), F.sum("payer_count")),
    )
    n = col("payer_count")
    observed = col("victim_count")
    expected = n * (merchants.metrics["victim_share"] or 0.0)
    non_victim_term = when(
        n > observed, (n - observed) * log(try_divide(n - observed, n - expected))
    ).otherwise(0.0)
    log_likelihood_ratio = (
        observed * log(try_divide(observed, expected)) + non_victim_term
    )
    return (
        merchants.rows.filter(observed > expected)
        .withColumns(
            {
                "expected_victims": expected,
                "p_value": merchants.count * exp(-log_likelihood_ratio),
            }
        )
        .filter(col("p_value") <= significance)
        .orderBy(log_likelihood_ratio.desc(), "merchant")
    )
