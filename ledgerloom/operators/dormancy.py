"""Customer dormancy and reactivation analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lead,
    lit,
    product,
)

from ledgerloom.functions.clock import step_to_day, step_as_long
from ledgerloom.functions.measures import is_customer
from ledgerloom.functions.scoring import dormancy_severity
from ledgerloom.plans.ordering import top_k_rows
from ledgerloom.rules import DormancyRule


def account_activity(txn: DataFrame) -> DataFrame:
    """Return the last active step and transaction count for each sender."""
    return txn.groupBy(col("nameOrig").alias("customerId")).agg(
        F.max("step").alias("last_active_step"), count("*").alias("transaction_count")
    )


def dormancy_report(
    txn: DataFrame, rule: DormancyRule = DormancyRule(), max_step: int | None = None
) -> DataFrame:
    """Return dormant customers with their severity.

    Inactivity is measured up to the maximum step of any sender, including merchants. Pass it as `max_step` if known.
    """
    max_dataset_step = (
        txn.agg(F.max("step")).scalar() if max_step is None else lit(max_step)
    )
    idle_steps = col("max_dataset_step") - step_as_long("last_active_step")
    return (
        account_activity(txn.filter(is_customer()))
        .withColumn("max_dataset_step", max_dataset_step)
        .select(
            "customerId",
            "last_active_step",
            "transaction_count",
            idle_steps.try_cast("int").alias("inactivity_steps"),
            dormancy_severity(col("transaction_count"), idle_steps, rule).alias(
                "severity"
            ),
            "max_dataset_step",
        )
        .filter(col("severity").isNotNull())
    )


def inactivity_sort_order() -> list[Column]:
    return [asc("last_active_step"), asc("customerId")]


def most_dormant(report: DataFrame, k: int = 20) -> DataFrame:
    return top_k_rows(report, inactivity_sort_order(), k)


def dormancy_reactivations(
    txn: DataFrame, rule: DormancyRule = DormancyRule()
) -> DataFrame:
    """Return each reactivation of a dormant customer, with the amount sent in the hour of reactivation."""
    gap_steps = col("return_step") - step_as_long("last_active_step")
    return (
        _inactivity_gaps(txn)
        .select(
            "customerId",
            "last_active_step",
            "return_step",
            gap_steps.try_cast("int").alias("gap_steps"),
            dormancy_severity(col("sent_before"), gap_steps, rule).alias("severity"),
            "return_amount",
        )
        .filter(col("severity").isNotNull())
    )


def dormancy_return_curve(
    txn: DataFrame, rule: DormancyRule = DormancyRule()
) -> DataFrame:
    """Compute the survival curve of established customers' inactivity gaps, to help tune the dormancy threshold.

    Of the `reached_count` gaps lasting at least `idle_days` whole days, `returned_count` ended within the next day
    and `ongoing_count` are still open at that length. `silent_percent` is the Kaplan-Meier estimate of the share
    lasting beyond that day, with ongoing gaps treated as right-censored. The windows run over one row per day.
    """
    gap_end = coalesce("return_step", txn.agg(F.max("step")).scalar())
    idle_days = step_to_day(gap_end - step_as_long("last_active_step")).alias(
        "idle_days"
    )
    at_risk_count = F.sum(col("returned_count") + col("ongoing_count")).over(
        Window.orderBy(desc("idle_days"))
    )
    daily_survival_rate = 1 - col("returned_count") / col("reached_count")
    return (
        _inactivity_gaps(txn)
        .filter(col("sent_before") >= rule.min_transactions)
        .groupBy(idle_days)
        .agg(
            count("return_step").alias("returned_count"),
            count_if(isnull("return_step")).alias("ongoing_count"),
        )
        .select(
            "idle_days",
            at_risk_count.alias("reached_count"),
            "returned_count",
            "ongoing_count",
        )
        .withColumn(
            "silent_percent",
            product(daily_survival_rate).over(Window.orderBy("idle_days")) * 100,
        )
    )


def _inactivity_gaps(txn: DataFrame) -> DataFrame:
    """Pair each of a customer's active hours with the next one. `return_step` is null for the last active hour.

    The window runs over hourly totals, so each account's partition has at most one row per hour of history.
    """
    customer_window = Window.partitionBy("customerId").orderBy("last_active_step")
    return (
        txn.filter(is_customer() & col("step").isNotNull())
        .groupBy(
            col("nameOrig").alias("customerId"), col("step").alias("last_active_step")
        )
        .agg(count("*").alias("sent"), F.sum("amount").alias("amount"))
        .select(
            "customerId",
            "last_active_step",
            F.sum("sent").over(customer_window).alias("sent_before"),
            lead("last_active_step").over(customer_window).alias("return_step"),
            lead("amount").over(customer_window).alias("return_amount"),
        )
    )
