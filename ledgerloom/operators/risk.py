"""Risk scoring for recently active accounts, using four factors normalized by their maximum across accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from ledgerloom.functions.clock import step_as_long
from ledgerloom.functions.measures import is_fraud, is_type, percent, sum_columns
from ledgerloom.functions.scoring import relative_to, risk_tier, weighted_sum
from ledgerloom.operators.periods import latest_step, filter_trailing_window
from ledgerloom.plans.ordering import top_k_rows, with_maxima
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import lookup_join
from ledgerloom.rules import DAY_STEPS, RiskPolicy
from ledgerloom.schema import CASH_OUT, TRANSFER

# Maps each raw factor column to its max-normalized score column.
FACTOR_SCORES = {
    "transaction_frequency": "frequency_score",
    "average_transfer_amount": "transfer_amount_score",
    "cash_out_proportion": "cash_out_score",
    "unique_destination_count": "destination_score",
}
ADDITIVE_METRICS = (
    "row_count",
    "transfer_count",
    "transfer_amount",
    "cash_out_count",
    "fraud_count",
)
SCORE_COLUMNS = ("customerId", "risk_score", "risk_tier")
UNSCORED = "Unscored"


def risk_activity(txn: DataFrame) -> DataFrame:
    """Project additive metrics that can be pre-aggregated by sender and receiver without changing any factor."""
    transfer_amount = when(is_type(TRANSFER), col("amount"))
    return txn.select(
        col("nameOrig").alias("customerId"),
        "nameDest",
        "step",
        lit(1).cast("long").alias("row_count"),
        transfer_amount.isNotNull().cast("long").alias("transfer_count"),
        transfer_amount.alias("transfer_amount"),
        is_type(CASH_OUT).cast("long").alias("cash_out_count"),
        is_fraud().cast("long").alias("fraud_count"),
    )


def account_factors(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four raw risk factors and the labelled fraud count for each account.

    The exact distinct count shuffles by sender and receiver first, which reduces skew from high-volume senders.
    """
    return activity.groupBy(*by, "customerId").agg(
        *_factor_aggregates(count_distinct("nameDest")), *sum_columns("fraud_count")
    )


def with_risk_scores(
    factors: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add the four normalized factors, `risk_score` and `risk_tier` to the factors of a single period."""
    return _score_factors(with_maxima(factors, list(FACTOR_SCORES)), policy)


def risk_factors(
    txn: DataFrame, policy: RiskPolicy = RiskPolicy(), as_of: int | None = None
) -> DataFrame:
    """Return the raw and normalized factors behind each account's score for the period."""
    return _score_trailing_window(txn, policy, as_of).select(
        "customerId", *FACTOR_SCORES, *FACTOR_SCORES.values()
    )


def risk_scores(
    txn: DataFrame, policy: RiskPolicy = RiskPolicy(), as_of: int | None = None
) -> DataFrame:
    """Return the risk score and tier of every account that sent a transaction in the period ending at `as_of`."""
    return _score_trailing_window(txn, policy, as_of).select(*SCORE_COLUMNS)


def top_risk(scores: DataFrame, k: int = 10) -> DataFrame:
    return top_k_rows(scores, [desc("risk_score"), asc("customerId")], k)


def risk_score_history(
    txn: DataFrame, policy: RiskPolicy = RiskPolicy(), every: int = DAY_STEPS
) -> DataFrame:
    """Compute a score snapshot per `as_of_step`, going back from the latest step in intervals of `every` steps.

    All overlapping periods are computed in one scan. A transaction counts its receiver only in periods that
    contain no later transaction to that receiver, which makes the distinct count additive. All factors then derive
    from sums, so rows are pre-aggregated by sender and exploded into periods without shuffling the exploded rows.
    """
    max_step = latest_step(txn) or 0
    age = max_step - step_as_long()
    # Period n ends at max_step - n * every. A row belongs to all periods from `newest_period` to `oldest_period`.
    newest_period = greatest(
        ceil((age - (policy.window_steps - 1)) / every), lit(0)
    ).alias("newest")
    oldest_period = floor(age / every).alias("oldest")
    covered_through = lag("oldest", default=-1).over(
        Window.partitionBy("customerId", "nameDest").orderBy("oldest", "newest")
    )
    receiver_count = when(col("period") > col("covered"), col("receivers")).otherwise(0)
    factors = (
        risk_activity(txn)
        .groupBy("customerId", "nameDest", newest_period, oldest_period)
        .agg(*sum_columns(*ADDITIVE_METRICS))
        .filter(col("newest") <= col("oldest"))
        .withColumn("covered", greatest(covered_through, col("newest") - 1))
        .groupBy("customerId", "newest", "oldest", "covered")
        .agg(*sum_columns(*ADDITIVE_METRICS), count("nameDest").alias("receivers"))
        .repartition("customerId")
        .withColumn("period", explode(sequence("newest", "oldest")))
        .groupBy("period", "customerId")
        .agg(*_factor_aggregates(F.sum(receiver_count)))
    )
    as_of_step = (max_step - col("period") * every).cast("int").alias("as_of_step")
    return _score_periods(factors, policy).select(as_of_step, *SCORE_COLUMNS)


def risk_tier_migration(txn: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Count accounts by risk tier transition from the previous period to the latest one."""
    max_step = latest_step(txn) or 0
    period = floor((max_step - step_as_long()) / policy.window_steps)
    activity = risk_activity(
        filter_trailing_window(txn, 2 * policy.window_steps, max_step)
    ).withColumn("period", period)
    return (
        _score_periods(account_factors(activity, by=["period"]), policy)
        .groupBy("customerId")
        .agg(
            F.max(when(col("period") == 1, col("risk_tier"))).alias("from_tier"),
            F.max(when(col("period") == 0, col("risk_tier"))).alias("to_tier"),
        )
        .fillna(UNSCORED, ["from_tier", "to_tier"])
        .groupBy("from_tier", "to_tier")
        .agg(count("*").alias("account_count"))
    )


def risk_tier_spells(score_history: DataFrame, every: int = DAY_STEPS) -> DataFrame:
    """Collapse `risk_score_history` to one row per account and run of consecutive snapshots in the same tier."""
    row_number = F.row_number().over(
        Window.partitionBy("customerId", "risk_tier").orderBy("as_of_step")
    )
    return (
        score_history.withColumn(
            "spell", step_as_long("as_of_step") - row_number * every
        )
        .groupBy("customerId", "risk_tier", "spell")
        .agg(
            F.min("as_of_step").alias("first_step"),
            F.max("as_of_step").alias("last_step"),
            F.max("risk_score").alias("peak_score"),
        )
        .drop("spell")
    )


def risk_score_backtest(txn: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Measure how well the previous period's tiers predict which accounts send labelled fraud in the latest period.

    Accounts active only in the latest period are reported as unscored. `lift` is a tier's account fraud rate
    divided by the overall rate, so it should increase with the tier if the score is predictive.
    """
    max_step = latest_step(txn) or 0
    recent_txn = filter_trailing_window(txn, policy.window_steps, max_step)
    outcomes = recent_txn.groupBy("nameOrig").agg(F.max(is_fraud()).alias("fraud"))
    global_window = Window.partitionBy()
    overall_percent = percent(
        F.sum("fraud_account_count").over(global_window),
        F.sum("account_count").over(global_window),
    )
    return (
        risk_scores(txn, policy, max_step - policy.window_steps)
        .join(outcomes, col("customerId").eqNullSafe(col("nameOrig")), "full")
        .fillna(UNSCORED, ["risk_tier"])
        .groupBy("risk_tier")
        .agg(
            count("*").alias("account_count"),
            count_if("fraud").alias("fraud_account_count"),
        )
        .withColumn("fraud_percent", percent("fraud_account_count", "account_count"))
        .withColumn("lift", try_divide("fraud_percent", overall_percent))
    )


def _factor_aggregates(receiver_count: Column) -> list[Column]:
    """Build the aggregate expressions that derive an account's four raw factors from its `ADDITIVE_METRICS`."""
    return [
        F.sum("row_count").alias("transaction_frequency"),
        try_divide(F.sum("transfer_amount"), F.sum("transfer_count")).alias(
            "average_transfer_amount"
        ),
        (F.sum("cash_out_count") / F.sum("row_count")).alias("cash_out_proportion"),
        receiver_count.alias("unique_destination_count"),
    ]


def _score_trailing_window(
    txn: DataFrame, policy: RiskPolicy, as_of: int | None
) -> DataFrame:
    recent_txn = filter_trailing_window(txn, policy.window_steps, as_of)
    return with_risk_scores(account_factors(risk_activity(recent_txn)), policy)


def _score_factors(factors: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Normalize factors by the period maxima in the `largest` struct column, then add the risk score and tier."""
    normalized_factors = {
        score: relative_to(coalesce(factor, lit(0)), col("largest")[factor])
        for factor, score in FACTOR_SCORES.items()
    }
    weights = {
        "frequency_score": policy.frequency_weight,
        "transfer_amount_score": policy.transfer_amount_weight,
        "cash_out_score": policy.cash_out_weight,
        "destination_score": policy.destination_weight,
    }
    return (
        factors.withColumns(normalized_factors)
        .withColumn("risk_score", greatest(weighted_sum(weights), lit(0.0)))
        .withColumn("risk_tier", risk_tier(col("risk_score"), policy))
        .drop("largest")
    )


def _score_periods(factors: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Score the factors of each `period` against the maxima of that period."""
    materialized = save(factors.select("period", "customerId", *FACTOR_SCORES)).rows
    maxima = struct(*[F.max(factor).alias(factor) for factor in FACTOR_SCORES]).alias(
        "largest"
    )
    return _score_factors(
        lookup_join(
            materialized, save(materialized.groupBy("period").agg(maxima)), ["period"]
        ),
        policy,
    )
