"""Aggregate tables for the fraud, customer, and risk and compliance dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    when,
)

from ledgerloom.functions.clock import step_to_day
from ledgerloom.functions.measures import (
    fraud_aggregates,
    is_fraud,
    percent,
    sum_columns,
)
from ledgerloom.operators.compliance import SUMMARY_TOTALS
from ledgerloom.operators.customers import account_summary, customer_360
from ledgerloom.operators.fraud import is_suspicious
from ledgerloom.operators.periods import latest_step, filter_trailing_window
from ledgerloom.operators.risk import UNSCORED, risk_scores
from ledgerloom.rules import FraudRule, Policies, RiskPolicy

# Names of the subtotal levels, in the order of Spark's grouping id for a cube over tier and type.
GRAINS = ("tier_type", "tier", "type", "all")


def fraud_alert_board(txn: DataFrame, rule: FraudRule = FraudRule()) -> DataFrame:
    """Aggregate flagged transactions, amounts, accounts and confirmed fraud per day and monitored type."""
    is_flagged = is_suspicious(rule)
    return (
        txn.filter(col("type").isin(*rule.types))
        .groupBy(step_to_day(col("step")).alias("day_no"), "type")
        .agg(
            count("*").alias("transaction_count"),
            count_if(is_flagged).alias("flagged_count"),
            F.sum(when(is_flagged, col("amount")).otherwise(0.0)).alias(
                "flagged_amount"
            ),
            count_distinct(when(is_flagged, col("nameOrig"))).alias("flagged_accounts"),
            count_if(is_flagged & is_fraud()).alias("confirmed_count"),
        )
        .withColumn("flagged_percent", percent("flagged_count", "transaction_count"))
    )


def customer_segment_board(
    profiles: DataFrame, txn: DataFrame, policies: Policies = Policies()
) -> DataFrame:
    """Aggregate customer counts, balances, mean scores, dormancy, churn and fraud per segment and region."""
    return segment_totals(
        customer_360(
            profiles, txn, policies, attributes=("segment", "address.region", "balance")
        )
    )


def segment_totals(customers: DataFrame) -> DataFrame:
    """Compute the `customer_segment_board` aggregates from a customer table with a `region` column."""
    return customers.groupBy("segment", "region").agg(
        count("*").alias("customer_count"),
        count_if(col("transaction_count") > 0).alias("active_count"),
        count("severity").alias("dormant_count"),
        count_if(col("churn_alert_windows") > 0).alias("churn_alerted_count"),
        count_if(col("fraud_count") > 0).alias("fraud_customer_count"),
        F.sum("balance").alias("total_balance"),
        avg("risk_score").alias("avg_risk_score"),
        avg("clv_score").alias("avg_clv_score"),
    )


def risk_compliance_board(
    txn: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Aggregate the latest period by sender risk tier and type, with `grain` identifying the subtotal level.

    Transactions are pre-aggregated by sender and type before the join to risk tiers, which avoids hot join keys.
    """
    max_step = latest_step(txn)
    recent_txn = filter_trailing_window(txn, policy.window_steps, max_step)
    totals = recent_txn.groupBy("nameOrig", "type").agg(
        *fraud_aggregates("transaction_volume")
    )
    has_null_sender = F.max(col("nameOrig").isNull().cast("int"))
    return (
        totals.join(
            risk_scores(txn, policy, max_step),
            col("nameOrig").eqNullSafe(col("customerId")),
        )
        .cube("risk_tier", "type")
        .agg(
            lit(list(GRAINS))[grouping_id()].alias("grain"),
            (count_distinct("nameOrig") + has_null_sender).alias("account_count"),
            *sum_columns(*SUMMARY_TOTALS),
        )
        .select("grain", "risk_tier", "type", "account_count", *SUMMARY_TOTALS)
        .withColumn("fraud_rate", percent("fraud_count", "transaction_volume"))
    )


def risk_value_matrix(txn: DataFrame, policies: Policies = Policies()) -> DataFrame:
    """Return the account count, total amount and fraud account count per risk tier and lifetime value tier."""
    return (
        account_summary(txn, policies)
        .fillna(UNSCORED, ["risk_tier"])
        .groupBy("risk_tier", "clv_tier")
        .agg(
            count("*").alias("account_count"),
            F.sum("total_amount").alias("total_amount"),
            count_if(col("fraud_count") > 0).alias("fraud_account_count"),
        )
    )
