"""Customer lifetime value (CLV): a weighted index over an account's full history, not a monetary amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc_nulls_last, floor

from ledgerloom.functions.clock import step_as_long
from ledgerloom.functions.measures import fraud_aggregates, sum_columns
from ledgerloom.functions.scoring import (
    recency_score,
    relative_to,
    value_tier,
    weighted_sum,
)
from ledgerloom.plans.ordering import top_k_rows, with_maxima, with_running_sum
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import salted_join
from ledgerloom.rules import ValuePolicy

METRICS = (
    "total_transaction_amount",
    "transaction_count",
    "distinct_transaction_types",
    "last_active_step",
)
COMPONENTS = (
    "transaction_volume_score",
    "transaction_frequency_score",
    "product_diversity_score",
    "recency_score",
)
SCORE_COLUMNS = ("customerId", *COMPONENTS, "clv_score", "clv_tier")

# Round scores to this precision before ranking, so that floating-point summation order cannot break a tie.
RANK_DECIMALS = 9


def product_totals(txn: DataFrame) -> DataFrame:
    """Aggregate totals per account and transaction type, the coarsest grain at which two histories can be merged."""
    return txn.groupBy(col("nameOrig").alias("customerId"), "type").agg(
        *fraud_aggregates("transaction_count"), F.max("step").alias("last_active_step")
    )


def merge_product_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customerId", "type").agg(
        *sum_columns("transaction_count", "total_amount", "fraud_count"),
        F.max("last_active_step").alias("last_active_step"),
    )


def account_metrics(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up `product_totals` into the four raw metrics, plus any `extra_aggs`, for each account."""
    return totals.groupBy("customerId").agg(
        F.sum("total_amount").alias("total_transaction_amount"),
        F.sum("transaction_count").alias("transaction_count"),
        count("type").alias("distinct_transaction_types"),
        F.max("last_active_step").alias("last_active_step"),
        *extra_aggs,
    )


def with_value_scores(
    metrics: DataFrame, policy: ValuePolicy = ValuePolicy()
) -> DataFrame:
    """Add `idle_steps`, the four components, `clv_score` and `clv_tier` to the metrics of all accounts.

    The score is null if all of an account's amounts or all of its steps are null. Scores are not clamped.
    """
    maxima = col("largest")
    idle_steps = maxima["last_active_step"] - step_as_long("last_active_step")
    components = (
        relative_to(
            col("total_transaction_amount"), maxima["total_transaction_amount"]
        ),
        relative_to(col("transaction_count"), maxima["transaction_count"]),
        col("distinct_transaction_types") / policy.product_types,
        recency_score(idle_steps, policy.recency_cutoff_steps),
    )
    weights = (
        policy.volume_weight,
        policy.frequency_weight,
        policy.diversity_weight,
        policy.recency_weight,
    )
    return (
        with_maxima(metrics, metrics.drop("customerId").columns)
        .withColumns({"idle_steps": idle_steps, **dict(zip(COMPONENTS, components))})
        .withColumn("clv_score", weighted_sum(dict(zip(COMPONENTS, weights))))
        .withColumn("clv_tier", value_tier(col("clv_score"), policy))
        .drop("largest")
    )


def clv_scores(txn: DataFrame, policy: ValuePolicy = ValuePolicy()) -> DataFrame:
    """Return the CLV components, score and tier for every sending account."""
    return with_value_scores(account_metrics(product_totals(txn)), policy).select(
        *SCORE_COLUMNS
    )


def top_clv(scores: DataFrame, k: int = 10) -> DataFrame:
    return top_k_rows(scores, [desc_nulls_last("clv_score"), asc("customerId")], k)


def clv_percentile_ranks(scores: DataFrame) -> DataFrame:
    """Compute each scored account's rank, percentile and decile. Rank 1 is the highest score and ties share a rank.

    Distinct scores are ranked in blocks of at most 100,000, and the ranks are joined back to the accounts.
    """
    rounded_scores = scores.select(
        "customerId", F.round("clv_score", RANK_DECIMALS).alias("clv_score")
    )
    accounts = save(rounded_scores, scored=count("clv_score"))
    scored_accounts = accounts.rows.filter(col("clv_score").isNotNull())
    scored_count = accounts.metrics["scored"]
    tie_counts = scored_accounts.groupBy("clv_score").agg(count("*").alias("tied"))
    cumulative_counts = with_running_sum(
        tie_counts, "same_or_lower", value="tied", position="clv_score", width=1e-4
    )
    higher_count = scored_count - col("same_or_lower")
    return salted_join(
        scored_accounts, cumulative_counts, ["clv_score"], fact_count=scored_count
    ).select(
        "customerId",
        "clv_score",
        (higher_count + 1).alias("clv_rank"),
        (col("same_or_lower") / scored_count * 100).alias("percentile"),
        (floor(higher_count * 10 / scored_count) + 1).cast("int").alias("decile"),
    )
