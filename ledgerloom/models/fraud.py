"""A fraud classifier trained on investigator labels."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from ledgerloom.functions.clock import is_night
from ledgerloom.functions.measures import (
    null_as_false,
    is_customer,
    is_fraud,
    is_type,
    safe_log1p,
)
from ledgerloom.models.linear import fit_classifier, with_probability
from ledgerloom.models.records import (
    LAST_WEEK,
    log_bucket,
    week_index,
    weekly_account_history,
    with_records,
)
from ledgerloom.operators.balances import is_balance_mismatch
from ledgerloom.operators.fraud import matches_fraud_pattern, is_suspicious
from ledgerloom.plans.scratch import save
from ledgerloom.rules import WEEK_STEPS, FraudRule, TriagePolicy
from ledgerloom.schema import CASH_OUT, DEBIT, PAYMENT, TRANSFER


@dataclass(frozen=True)
class FraudModel:
    """A classifier with account history snapshots for the week ending at `latest_step` and for all later steps."""

    classifier: LogisticRegressionModel
    records: DataFrame
    latest_step: int

    @classmethod
    def fit(
        cls, txn: DataFrame, latest_step: int, reg_param: float = 1e-3
    ) -> "FraudModel":
        """Train with the last week held out. Its labels only affect the scores of later transactions."""
        records = save(weekly_account_history(txn, latest_step)).rows
        train_txn = txn.filter(col("step") <= latest_step - WEEK_STEPS)
        train_df = _with_needed_records(train_txn, records, week_index(latest_step))
        classifier = fit_classifier(train_df, _feature_columns(), is_fraud(), reg_param)
        return cls(classifier, records.filter(col("week") >= LAST_WEEK), latest_step)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, latest_step: int) -> "FraudModel":
        classifier = LogisticRegressionModel.load(f"{folder}/classifier")
        return cls(classifier, spark.read.parquet(f"{folder}/records"), latest_step)

    def store(self, folder: str) -> None:
        self.classifier.save(f"{folder}/classifier")
        self.records.write.parquet(f"{folder}/records")

    def score(self, txn: DataFrame, row_count: int | None = None) -> DataFrame:
        """Add `fraud_probability`. Rows older than the last week are scored with the last week's snapshots."""
        week = greatest(week_index(self.latest_step), lit(LAST_WEEK))
        enriched_txn = _with_needed_records(txn, self.records, week, row_count)
        return with_probability(
            enriched_txn, self.classifier, _feature_columns(), "fraud_probability"
        ).drop("sender", "receiver")


def select_alert_threshold(holdout_df: DataFrame, triage: TriagePolicy) -> float:
    """Return the lowest probability threshold, in steps of 0.01, that meets the policy's precision on scored rows.

    Precision is estimated by its Wilson lower bound (z = 1) to limit the effect of small-sample noise. If no
    threshold meets the target, the one with the highest estimate is returned.
    """
    probability_bucket = floor(col("fraud_probability") * 100).alias("hundredth")
    eligible_df = holdout_df.filter(col("fraud_probability") >= triage.min_probability)
    bucket_counts = (
        eligible_df.groupBy(probability_bucket)
        .agg(count("*"), count_if(is_fraud()))
        .collect()
    )
    alerts = 0
    frauds = 0
    candidates = [(0.0, -triage.min_probability)]
    for bucket, bucket_alerts, bucket_frauds in sorted(bucket_counts, reverse=True):
        alerts = alerts + bucket_alerts
        frauds = frauds + bucket_frauds
        wilson_bound = (
            frauds + 0.5 - math.sqrt(frauds * (alerts - frauds) / alerts + 0.25)
        ) / (alerts + 1)
        candidates.append(
            (
                min(wilson_bound, triage.min_precision),
                -max(bucket / 100, triage.min_probability),
            )
        )
    return -max(candidates)[1]


def _with_needed_records(
    txn: DataFrame, records: DataFrame, week: Column, row_count: int | None = None
) -> DataFrame:
    """Add account history to outflows. Other rows do not use it, so they are kept but skip both joins."""
    enriched_outflows = with_records(
        txn.filter(_is_outflow()), records, week, row_count
    )
    return enriched_outflows.unionByName(
        txn.filter(~null_as_false(_is_outflow())), allowMissingColumns=True
    )


def _is_outflow() -> Column:
    return col("type").isin(*FraudRule().types)


def _feature_columns() -> list[Column]:
    """Return all feature columns.

    Amounts and counts are bucketed and ratios rounded to tenths, which bounds the number of distinct training examples.
    """
    return [*_transaction_feature_columns(), *_history_feature_columns()]


def _transaction_feature_columns() -> list[Column]:
    """Return features derived from the transaction alone, excluding its two label columns."""
    rule = FraudRule()
    amount_bucket, old_balance_bucket, new_balance_bucket = (
        log_bucket(col(name)) for name in ("amount", "oldbalanceOrg", "newbalanceOrig")
    )
    is_outflow = _is_outflow()
    empties_account = (col("oldbalanceOrg") > 0) & (col("newbalanceOrig") == 0)
    to_empty_account = (col("oldbalanceDest") == 0) & (col("newbalanceDest") > 0)
    is_round_amount = col("amount") % 10 == 0
    log_ratio = least(
        safe_log1p(col("amount")) - safe_log1p(col("oldbalanceOrg")), lit(0.0)
    )
    amount_to_balance_ratio = rint(exp(log_ratio) * 10) / 10
    return [
        *[is_type(name) for name in (TRANSFER, CASH_OUT, PAYMENT, DEBIT)],
        amount_bucket,
        old_balance_bucket,
        new_balance_bucket,
        log_bucket(col("oldbalanceDest")),
        amount_to_balance_ratio,
        when(is_outflow, amount_bucket),
        when(is_outflow, (amount_bucket - math.log(rule.min_amount)) ** 2),
        when(is_outflow, amount_to_balance_ratio),
        is_outflow & empties_account,
        matches_fraud_pattern(rule),
        is_suspicious(rule),
        is_customer("nameDest"),
        is_night(col("step")),
        is_balance_mismatch(),
        is_round_amount,
        is_round_amount & is_type(CASH_OUT),
        to_empty_account,
    ]


def _history_feature_columns() -> list[Column]:
    """Return outflow features: the amount relative to the sender's history, and both parties' activity and fraud rates."""
    sender = col("sender")
    receiver = col("receiver")
    amount_bucket = log_bucket(col("amount"))
    fraud_rates = [
        rint(10 * history[f"{direction}_frauds"] / (history[direction] + 1))
        for history in (sender, receiver)
        for direction in ("sent", "received")
    ]
    sender_features = [
        log_bucket(sender.sent),
        log_bucket(sender.sent) == 0,
        rint(amount_bucket - try_divide(sender.band_total, sender.amounts)),
        greatest(amount_bucket - sender.top_band, lit(0.0)),
    ]
    receiver_features = [
        log_bucket(receiver.received),
        log_bucket(receiver.received) == 0,
        log_bucket(receiver.sent),
    ]
    return [
        *[when(_is_outflow(), feature) for feature in (*sender_features, *fraud_rates)],
        *[when(is_type(TRANSFER), feature) for feature in receiver_features],
    ]
