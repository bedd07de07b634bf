"""Unsupervised anomaly scoring of transactions against each sender's baseline behaviour."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from ledgerloom.functions.clock import is_night
from ledgerloom.functions.measures import null_as_false, sum_columns
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import lookup_join
from ledgerloom.rules import FraudRule

# Per-sender means are smoothed towards the global mean, which is weighted as this many transactions.
PRIOR_ROWS = 5
# Log amounts are modelled with a Student's t-distribution, with a lower bound on the variance.
TAIL_DEGREES_OF_FREEDOM = 4
MIN_VARIANCE = 0.05


def anomaly_scores(txn: DataFrame) -> DataFrame:
    """Add an `anomaly_score` and its largest contributor, `main_reason`, to every transaction.

    The score sums the surprisal, in nats, of the amount and four behaviour flags given the sender's other
    transactions. The flags are outflow, emptied account, night-time activity and one-off receiver.
    Sender statistics are leave-one-out, so an outlier cannot mask itself by shifting its own baseline.
    """
    # Join keys are wrapped in structs so that a null sender matches like any other account.
    keyed_txn = txn.withColumn("pair", struct("nameOrig", "nameDest"))
    repeat_pairs = save(
        keyed_txn.groupBy("pair")
        .agg(count("*").alias("payments"))
        .filter(col("payments") > 1)
    )
    flags = {
        "moves_money_out": col("type").isin(*FraudRule.types),
        "empties_account": (col("oldbalanceOrg") > 0) & (col("newbalanceOrig") == 0),
        "at_night": is_night(col("step")),
        "one_off_receiver": col("payments").isNull(),
    }
    log_amount = log1p(F.abs("amount"))
    measures = {
        "rows": lit(1),
        "amounts": log_amount.isNotNull().cast("int"),
        "size": coalesce(log_amount, lit(0.0)),
        "square": coalesce(log_amount * log_amount, lit(0.0)),
        **{
            name: null_as_false(condition).cast("int")
            for name, condition in flags.items()
        },
    }
    joined = save(
        lookup_join(keyed_txn, repeat_pairs, ["pair"], "left", col("payments")).drop(
            "pair"
        )
    )
    measures_df = joined.rows.withColumns({"sender": struct("nameOrig"), **measures})
    by_sender = measures_df.groupBy("sender").agg(
        struct(*sum_columns(*measures)).alias("own")
    )
    sender_totals = save(
        by_sender, **{name: F.sum(col("own")[name]) for name in measures}
    )

    def smoothed_mean(value_col: str, count_col: str) -> Column:
        """Return the sender's leave-one-out mean of a measure, smoothed towards the global mean."""
        global_mean = (sender_totals.metrics[value_col] or 0) / (
            sender_totals.metrics[count_col] or 1
        )
        other_sum, other_count = (
            col("own")[measure] - col(measure) for measure in (value_col, count_col)
        )
        return (other_sum + PRIOR_ROWS * global_mean) / (other_count + PRIOR_ROWS)

    mean = smoothed_mean("size", "amounts")
    variance = greatest(
        smoothed_mean("square", "amounts") - mean * mean, lit(MIN_VARIANCE)
    )
    amount_surprisal = (
        (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((col("size") - mean) ** 2 / (TAIL_DEGREES_OF_FREEDOM * variance))
    )
    surprisals = {
        "unusual_amount": col("amounts") * amount_surprisal,
        **{
            name: when(
                col(name) == 1, F.abs(log(smoothed_mean(name, "rows")))
            ).otherwise(0.0)
            for name in flags
        },
    }
    reasons = [
        struct(col(name).alias("surprise"), lit(name.upper()).alias("reason"))
        for name in surprisals
    ]
    return (
        lookup_join(measures_df, sender_totals, ["sender"], fact_counts=col("own.rows"))
        .withColumns(surprisals)
        .select(
            *txn.columns,
            reduce(operator.add, map(col, surprisals)).alias("anomaly_score"),
            greatest(*reasons)["reason"].alias("main_reason"),
        )
    )
