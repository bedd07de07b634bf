"""Rule-based fraud detection, structuring alerts, and rule evaluation against investigators' labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from ledgerloom.functions.clock import step_as_long
from ledgerloom.functions.measures import (
    null_as_false,
    is_fraud,
    all_not_null,
    sum_columns,
)
from ledgerloom.rules import DAY_STEPS, FraudRule


def matches_fraud_pattern(rule: FraudRule) -> Column:
    """Match monitored transaction types that leave a zero destination balance, ignoring the amount threshold."""
    return col("type").isin(*rule.types) & (col("newbalanceDest") == 0)


def is_suspicious(rule: FraudRule) -> Column:
    return matches_fraud_pattern(rule) & (col("amount") > rule.min_amount)


def flag_fraud(txn: DataFrame, rule: FraudRule = FraudRule()) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows flagged by the rule. Labels are ignored and nulls never match."""
    return txn.filter(is_suspicious(rule))


def split_amount_alerts(
    txn: DataFrame, rule: FraudRule = FraudRule(), steps: int = DAY_STEPS
) -> DataFrame:
    """Flag senders whose amounts are each within the rule's threshold but exceed it in total over `steps` steps."""
    is_candidate = (
        matches_fraud_pattern(rule)
        & (col("amount") > 0)
        & (col("amount") <= rule.min_amount)
    )
    trailing_window = (
        Window.partitionBy("customerId")
        .orderBy(step_as_long())
        .rangeBetween(1 - steps, 0)
    )
    return (
        txn.filter(is_candidate & all_not_null("nameOrig", "step"))
        .groupBy(col("nameOrig").alias("customerId"), "step")
        .agg(count("*").alias("pieces"), F.sum("amount").alias("amount"))
        .select(
            "customerId",
            "step",
            F.sum("pieces").over(trailing_window).alias("piece_count"),
            F.round(F.sum("amount").over(trailing_window), 2).alias("total_amount"),
        )
        .filter(col("total_amount") > rule.min_amount)
    )


def fraud_rule_evaluation(txn: DataFrame, rule: FraudRule = FraudRule()) -> DataFrame:
    """Compute the confusion matrix, precision, recall and fraud amounts for the rule and the source system's flag."""
    fraud = is_fraud()

    def evaluate_detector(detector: str, flagged: Column) -> Column:
        is_true_positive = flagged & fraud
        is_false_negative = ~flagged & fraud
        return struct(
            lit(detector).alias("detector"),
            count_if(is_true_positive).alias("true_positives"),
            count_if(flagged & ~fraud).alias("false_positives"),
            count_if(is_false_negative).alias("false_negatives"),
            count_if(~flagged & ~fraud).alias("true_negatives"),
            try_divide(count_if(is_true_positive), count_if(flagged)).alias(
                "precision_share"
            ),
            try_divide(count_if(is_true_positive), count_if(fraud)).alias(
                "recall_share"
            ),
            coalesce(F.sum(when(is_true_positive, col("amount"))), lit(0.0)).alias(
                "caught_amount"
            ),
            coalesce(F.sum(when(is_false_negative, col("amount"))), lit(0.0)).alias(
                "missed_amount"
            ),
        )

    detector_metrics = array(
        evaluate_detector("rule", null_as_false(is_suspicious(rule))),
        evaluate_detector("source_flag", col("isFlaggedFraud").eqNullSafe(1)),
    )
    return txn.agg(detector_metrics.alias("outcomes")).select(inline("outcomes"))


def fraud_threshold_sweep(
    txn: DataFrame,
    rule: FraudRule = FraudRule(),
    spacing: int = 10_000,
    highest: int = 1_000_000,
) -> DataFrame:
    """Compute alert volume, precision and recall at each amount threshold from 0 to `highest`.

    A single scan buckets each row by the highest threshold it exceeds, or at level -1 if there is none. The
    cumulative sums then run over one row per threshold.
    """
    max_level = highest // spacing
    floor_level = least(
        floor(least("amount", lit(highest + spacing)) / spacing), lit(max_level)
    )
    exceeded_level = floor_level - (col("amount") <= floor_level * spacing).cast("int")
    bucketed = txn.select(
        when(matches_fraud_pattern(rule) & (col("amount") > 0), exceeded_level)
        .otherwise(-1)
        .alias("level"),
        lit(1).alias("flagged"),
        is_fraud().cast("int").alias("fraud"),
    )
    all_levels = txn.sparkSession.range(0, max_level + 1, numPartitions=1).select(
        "id", lit(0), lit(0)
    )
    descending_window = Window.orderBy(desc("level"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_count = F.sum("flagged").over(descending_window)
    true_positives = F.sum("fraud").over(descending_window)
    return (
        bucketed.union(all_levels)
        .groupBy("level")
        .agg(*sum_columns("flagged", "fraud"))
        .select(
            (col("level") * spacing).alias("min_amount"),
            flagged_count.alias("flagged_count"),
            true_positives.alias("true_positives"),
            try_divide(true_positives, flagged_count).alias("precision_share"),
            try_divide(true_positives, F.sum("fraud").over(unbounded_window)).alias(
                "recall_share"
            ),
        )
        .filter(col("min_amount") >= 0)
    )
