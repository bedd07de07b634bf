"""Reconciliation checks and account statistics based on the balances reported in transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lead,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    stack,
    when,
)

from ledgerloom.functions.clock import step_as_long
from ledgerloom.functions.measures import null_as_false, is_customer, all_not_null
from ledgerloom.operators.periods import latest_step
from ledgerloom.rules import WEEK_STEPS, ChurnRule


def is_balance_mismatch() -> Column:
    """Return whether the amount differs, to the cent, from the change in the sender's balance."""
    return F.abs(_balance_discrepancy()) >= 0.005


def balance_mismatches(txn: DataFrame) -> DataFrame:
    """Return transactions that do not reconcile. A negative `difference` means the balance changed by less than the amount."""
    return txn.filter(is_balance_mismatch()).select(
        "step",
        "type",
        "nameOrig",
        "amount",
        "oldbalanceOrg",
        "newbalanceOrig",
        F.round(_balance_discrepancy(), 2).alias("difference"),
    )


def balance_chain_breaks(txn: DataFrame) -> DataFrame:
    """Return accounts with breaks in balance continuity, which indicate missing or duplicate transactions.

    A ledger entry is a change in the account's balance, as sender or receiver. In a complete history, every opening
    balance but the first matches another entry's closing balance. A transaction with unreported balances leaves
    a gap without any data loss, so those gaps are subtracted from `break_count`.
    Balances are matched by value because rows within an hour have no defined order.
    """
    is_reported = null_as_false(col("opening") != col("closing"))
    reported_balances = when(is_reported, array("closing", "opening"))
    gap_count = F.sum(greatest(col("opened") - col("closed"), lit(0))) - 1
    return (
        _to_ledger_entries(txn)
        .filter(is_reported | ~col("amount").eqNullSafe(0))
        .select(
            "account", posexplode_outer(reported_balances).alias("opens", "balance")
        )
        .groupBy("account", "balance")
        .agg(
            *_opening_and_closing_counts(),
            count_if(isnull("opens")).alias("unreported")
        )
        .groupBy("account")
        .agg(
            F.sum("opened").alias("entry_count"),
            F.sum("unreported").alias("unreported_count"),
            (gap_count - F.sum("unreported")).alias("break_count"),
        )
        .filter(col("break_count") > 0)
    )


def average_balances(
    txn: DataFrame, rule: ChurnRule = ChurnRule(), steps: int = WEEK_STEPS
) -> DataFrame:
    """Return each customer's time-weighted average balance and low-balance hours over the latest period.

    Each closing balance, as sender or receiver, is carried forward until the next one, including balances from
    before the period. If an hour has several, the one that is not another entry's opening balance is used, falling
    back to the lowest. The window function runs over one row per account and hour.
    """
    end_step = (latest_step(txn) or 0) + 1
    valid_until = lead(step_as_long(), default=end_step).over(
        Window.partitionBy("customerId").orderBy("step")
    )
    hours, balance = col("hours"), col("balance")
    return (
        _to_ledger_entries(txn)
        .filter(is_customer("account") & all_not_null("step", "closing"))
        .select(
            "account",
            "step",
            posexplode(array("closing", "opening")).alias("opens", "balance"),
        )
        .groupBy(col("account").alias("customerId"), "step", "balance")
        .agg(*_opening_and_closing_counts())
        .filter(col("closed") > 0)
        .groupBy("customerId", "step")
        .agg(
            coalesce(
                F.min(when(col("closed") > col("opened"), balance)), F.min(balance)
            ).alias("balance")
        )
        .withColumn(
            "hours", valid_until - greatest(step_as_long(), lit(end_step - steps))
        )
        .filter(hours > 0)
        .groupBy("customerId")
        .agg(
            (F.sum(balance * hours) / F.sum(hours)).alias("average_balance"),
            F.min(balance).alias("lowest_balance"),
            F.sum(hours).alias("known_hours"),
            F.sum(when(balance <= rule.low_balance_up_to, hours).otherwise(0)).alias(
                "low_hours"
            ),
        )
    )


def _to_ledger_entries(txn: DataFrame) -> DataFrame:
    """Unpivot each transaction into sender and receiver entries. A receiver's `closing` balance of 0 means unreported."""
    sender_cols = ("nameOrig", "oldbalanceOrg", "newbalanceOrig")
    receiver_cols = ("nameDest", "oldbalanceDest", nullif("newbalanceDest", lit(0.0)))
    entries = stack(lit(2), *sender_cols, *receiver_cols).alias(
        "account", "opening", "closing"
    )
    return txn.select("step", "amount", entries).filter(all_not_null("account"))


def _opening_and_closing_counts() -> list[Column]:
    return [
        count_if(col("opens") == 1).alias("opened"),
        count_if(col("opens") == 0).alias("closed"),
    ]


def _balance_discrepancy() -> Column:
    return F.abs(col("newbalanceOrig") - col("oldbalanceOrg")) - F.abs("amount")
