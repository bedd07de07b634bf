"""Anti-money laundering checks for pass-through and funnel accounts that the fraud rule does not detect.

Both checks use a sliding window over hourly totals, so each account's partition has at most one row per hour of
history.
"""

import math
import sys
from collections import Counter
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    posexplode,
    sort_array,
    struct,
    udf,
    when,
)

from ledgerloom.functions.clock import step_as_long
from ledgerloom.functions.measures import is_customer, is_type, all_not_null
from ledgerloom.rules import LaunderingRule
from ledgerloom.schema import CASH_OUT, TRANSFER

# Pickle `_match_outflow` by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCHES_SCHEMA = "array<struct<step: int, received_amount: double, forwarded_amount: double, forwarded_count: long>>"


def pass_through_alerts(
    txn: DataFrame, rule: LaunderingRule = LaunderingRule()
) -> DataFrame:
    """Flag hours in which an account received a large amount by transfer and then forwarded all or nearly all of it.

    Outflows are transfers and cash-outs from that hour until `rule.within_steps` later, and are never double-counted
    across inflows. This also detects money mules who keep a commission, split an inflow or pool several.
    `forwarded_count` is the number of outgoing transactions in the matched hours. Self-transfers are ignored.
    """
    moves_funds = (
        is_type(TRANSFER) & ~col("nameOrig").eqNullSafe(col("nameDest"))
    ) | is_type(CASH_OUT)
    parties = array("nameOrig", when(is_type(TRANSFER), col("nameDest")))
    is_outgoing = col("end") == 0
    is_large = col("received") >= rule.min_amount
    lookback = (
        Window.partitionBy("account")
        .orderBy(step_as_long())
        .rangeBetween(-rule.within_steps, 0)
    )
    match_udf = udf(
        partial(_match_outflow, rule.within_steps, rule.tolerance),
        MATCHES_SCHEMA,
        useArrow=True,
    )
    return (
        txn.filter(
            moves_funds
            & (col("amount") > 0)
            & (col("amount") < math.inf)
            & all_not_null("step")
        )
        .select("step", "amount", posexplode(parties).alias("end", "account"))
        .filter(all_not_null("account"))
        .groupBy("account", "step")
        .agg(
            F.round(F.sum(when(~is_outgoing, col("amount"))), 2).alias("received"),
            F.sum(when(is_outgoing, col("amount")).otherwise(0.0)).alias("sent"),
            count_if(is_outgoing).alias("pieces"),
        )
        .withColumn("follows_large", F.max(is_large).over(lookback))
        .filter("follows_large")
        .groupBy("account")
        .agg(
            collect_list(
                struct("step", when(is_large, col("received")), "sent", "pieces")
            ).alias("hours")
        )
        .select("account", inline(match_udf(sort_array("hours"))))
    )


def funnel_alerts(txn: DataFrame, rule: LaunderingRule = LaunderingRule()) -> DataFrame:
    """Flag customers who receive transfers from many first-time senders in a short window, a common scam pattern.

    Returns one row per hour with a first-time transfer where `new_senders`, counted from `rule.within_steps` earlier,
    is at least `rule.min_new_senders`. `total_new_senders` is the cumulative count, which distinguishes a sudden
    spike from an account that has always had many senders.
    """
    account_window = Window.partitionBy("account").orderBy(step_as_long())
    return (
        txn.filter(
            is_type(TRANSFER)
            & is_customer("nameDest")
            & (col("nameOrig") != col("nameDest"))
        )
        .filter(all_not_null("step"))
        .groupBy("nameOrig", col("nameDest").alias("account"))
        .agg(F.min("step").alias("step"))
        .groupBy("account", "step")
        .count()
        .select(
            "account",
            "step",
            F.sum("count")
            .over(account_window.rangeBetween(-rule.within_steps, 0))
            .alias("new_senders"),
            F.sum("count").over(account_window).alias("total_new_senders"),
        )
        .filter(col("new_senders") >= rule.min_new_senders)
    )


def _match_outflow(
    within_steps: int, tolerance: float, hours: list[Row]
) -> list[tuple]:
    """Allocate one account's outflow, in cents, to its large inflows in FIFO order.

    The first pass gives each inflow the minimum needed for an alert, if available; the second allocates the rest.
    This keeps a retained inflow from masking a later one, and spreads a commission across all pooled inflows.
    """
    inflows = {
        step: round(100 * received) for step, received, _, _ in hours if received
    }
    remaining = {step: round(100 * sent) for step, _, sent, _ in hours}
    counts = {row[0]: row[-1] for row in hours}
    allocations: dict[int, Counter] = {}

    def allocate(step: int, target_cents: int) -> None:
        alloc = allocations.setdefault(step, Counter())
        for hour in filter(remaining.get, range(step, step + within_steps + 1)):
            if cents := min(target_cents - alloc.total(), remaining[hour]):
                alloc[hour], remaining[hour] = (
                    alloc[hour] + cents,
                    remaining[hour] - cents,
                )

    for step, received in inflows.items():
        min_cents = round(received * (1 - tolerance))
        if (
            sum(remaining.get(hour, 0) for hour in range(step, step + within_steps + 1))
            >= min_cents
        ):
            allocate(step, min_cents)
    for step in allocations:
        allocate(step, inflows[step])
    return [
        (step, inflows[step] / 100, alloc.total() / 100, sum(map(counts.get, alloc)))
        for step, alloc in allocations.items()
    ]
