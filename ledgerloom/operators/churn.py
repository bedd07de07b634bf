"""Churn signals per account and sliding window, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, count_if, when

from ledgerloom.functions.clock import (
    STREAM_LEAD_STEPS,
    step_to_time,
    time_to_step,
    step_as_long,
)
from ledgerloom.functions.measures import is_type, percent
from ledgerloom.rules import ChurnRule
from ledgerloom.schema import CASH_OUT, DEBIT, PAYMENT

# Signals in the order they appear in an alert. Each label is the signal name in upper case.
SIGNALS = ("low_frequency", "low_avg_amount", "cash_out_only", "low_or_zero_balance")
ALERT_COLUMNS = ("customerId", "window_start", "window_end", "signals", "signal_count")

# Means are compared as if rounded to nine decimals, so floating-point summation order cannot flip a signal.
MEAN_TOLERANCE = 0.5e-9


def churn_features(
    txn: DataFrame, rule: ChurnRule = ChurnRule(), **extra_aggs: Column
) -> DataFrame:
    """Compute six measures, any `extra_aggs`, the four signals and their count per account and window.

    When streaming, a window is finalised and its state evicted once event time is `rule.lateness_hours` past its end.
    A window with only null amounts has a null mean and signal count, so it never alerts.
    """
    # Offsetting by a multiple of the slide preserves window alignment. The offset is subtracted from the bounds below.
    offset_steps = STREAM_LEAD_STEPS - STREAM_LEAD_STEPS % rule.slide_hours
    window = F.window(
        "event_time", f"{rule.window_hours} hours", f"{rule.slide_hours} hours"
    )
    window_stats = (
        txn.filter(col("step").isNotNull())
        .withColumn("event_time", step_to_time(step_as_long() + offset_steps))
        .withWatermark("event_time", f"{rule.lateness_hours} hours")
        .groupBy("nameOrig", window)
        .agg(
            count("*").alias("window_txn_count"),
            avg("amount").alias("window_avg_amount"),
            *[
                count_if(is_type(name)).alias(f"{name.lower()}_count")
                for name in (CASH_OUT, PAYMENT, DEBIT)
            ],
            count_if(col("newbalanceOrig") <= rule.low_balance_up_to).alias(
                "low_balance_count"
            ),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )
    signals = (
        col("window_txn_count") < rule.low_frequency_below,
        col("window_avg_amount") < rule.low_amount_below - MEAN_TOLERANCE,
        col("cash_out_count") == col("window_txn_count"),
        col("low_balance_count") >= rule.min_low_balances,
    )
    return window_stats.select(
        col("nameOrig").alias("customerId"),
        step_to_time(time_to_step(col("window.start")) - offset_steps).alias(
            "window_start"
        ),
        step_to_time(time_to_step(col("window.end")) - offset_steps).alias(
            "window_end"
        ),
        *window_stats.columns[2:],
        *[signal.alias(name) for name, signal in zip(SIGNALS, signals)],
        sum(signal.cast("int") for signal in signals).alias("signal_count"),
    )


def churn_alerts(
    txn: DataFrame, rule: ChurnRule = ChurnRule(), **extra_aggs: Column
) -> DataFrame:
    """Return account windows with at least `rule.min_signals` signals, including signal labels and any `extra_aggs`."""
    alerts = churn_features(txn, rule, **extra_aggs).filter(
        col("signal_count") >= rule.min_signals
    )
    return alerts.withColumn("signals", _signal_labels()).select(
        *extra_aggs, *ALERT_COLUMNS
    )


def churn_alert_backtest(
    txn: DataFrame, rule: ChurnRule = ChurnRule(), silence_steps: int = 72
) -> DataFrame:
    """Measure how often each combination of signals was followed by `silence_steps` steps of inactivity.

    Later windows fully cover the steps after a window, and only windows with transactions exist. Inactivity can
    therefore be derived from the account's sequence of windows, without joining back to the transactions.
    """
    if (
        silence_steps < rule.window_hours
        or silence_steps % rule.slide_hours
        or rule.window_hours % rule.slide_hours
    ):
        raise ValueError(
            "the window and the silence must be whole slides, and the silence at least one window"
        )
    start_step = time_to_step(col("window_start"))
    lookahead_window = (
        Window.partitionBy("customerId")
        .orderBy(start_step)
        .rangeBetween(rule.window_hours, silence_steps)
    )
    is_outcome_known = (
        start_step + (rule.window_hours + silence_steps - 1)
        <= txn.agg(F.max("step")).scalar()
    )
    alert_label = when(
        col("signal_count") >= rule.min_signals, _signal_labels()
    ).otherwise("NO_ALERT")
    return (
        churn_features(txn.filter(col("nameOrig").isNotNull()), rule)
        .withColumn("silent", count("*").over(lookahead_window) == 0)
        .filter(is_outcome_known)
        .groupBy(alert_label.alias("signals"))
        .agg(count("*").alias("window_count"), count_if("silent").alias("silent_count"))
        .withColumn("silent_percent", percent("silent_count", "window_count"))
    )


def _signal_labels() -> Column:
    return concat_ws(", ", *[when(col(name), name.upper()) for name in SIGNALS])
