"""Data quality checks for issues that would otherwise silently distort scores and reports."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    least,
    lit,
    log,
    map_entries,
    map_keys,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerloom.functions.clock import utc_date, step_as_long
from ledgerloom.functions.measures import percent, sum_columns
from ledgerloom.operators.periods import (
    build_step_filter,
    latest_step,
    filter_trailing_window,
)
from ledgerloom.plans.ordering import with_running_max, with_running_sum
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import lookup_join
from ledgerloom.rules import WEEK_STEPS
from ledgerloom.schema import FIELDS, MESSAGE_ID_COLUMNS

# Inclusive lower bound of each amount bucket. Negative amounts fall into a separate bucket below these.
AMOUNT_BUCKET_BOUNDS = (0, 10, 100, 1_000, 10_000, 100_000, 1_000_000)


def deduplicate_with_counts(txn: DataFrame) -> DataFrame:
    """Deduplicate transactions and count their `copies`. There is no transaction ID, so all fields form the key."""
    return txn.groupBy(*FIELDS).agg(F.count("*").alias("copies"))


def repeated_transactions(txn: DataFrame) -> DataFrame:
    return deduplicate_with_counts(txn).filter(col("copies") > 1)


def history_quality_report(txn: DataFrame) -> DataFrame:
    """Return the count and percentage of rows failing each check, in one scan. A row can fail several checks."""
    failure_counts = {
        name: when(condition, col("copies"))
        for name, condition in _row_checks().items()
    }
    failure_counts["repeated_row"] = col("copies") - 1
    totals = [
        coalesce(F.sum(count), lit(0)).alias(name)
        for name, count in failure_counts.items()
    ]
    return (
        deduplicate_with_counts(txn)
        .agg(F.sum("copies").alias("all_rows"), *totals)
        .unpivot("all_rows", list(failure_counts), "check_name", "failing_rows")
        .select(
            "check_name",
            "failing_rows",
            percent("failing_rows", "all_rows").alias("failing_percent"),
        )
    )


def amount_drift(txn: DataFrame, steps: int = WEEK_STEPS) -> DataFrame:
    """Measure drift in the amount distribution between the previous and latest periods, per type.

    `drift` is the population stability index (PSI) over `AMOUNT_BUCKET_BOUNDS`; above about 0.25, thresholds and
    models calibrated on the previous period should be reviewed. It is null unless both periods have amounts.
    Additive smoothing of 0.5 per bucket keeps the index finite when a bucket is empty.
    """
    max_step = latest_step(txn) or 0
    is_latest = step_as_long() > max_step - steps
    bucket = sum(
        (col("amount") >= lower_bound).cast("int")
        for lower_bound in AMOUNT_BUCKET_BOUNDS
    )
    buckets = range(len(AMOUNT_BUCKET_BOUNDS) + 1)

    def compute_shares(period: str) -> Column:
        smoothed_total = col(f"{period}_count") + len(buckets) / 2
        return transform(period, lambda count: (count + 0.5) / smoothed_total)

    psi_terms = zip_with(
        compute_shares("previous"),
        compute_shares("latest"),
        lambda p, q: (q - p) * log(q / p),
    )
    psi = aggregate(psi_terms, lit(0.0), operator.add)
    return (
        filter_trailing_window(txn, 2 * steps, max_step)
        .filter(col("amount").isNotNull())
        .select("type", is_latest.alias("is_latest"), bucket.alias("band"))
        .groupBy("type")
        .agg(
            count_if(~col("is_latest")).alias("previous_count"),
            count_if("is_latest").alias("latest_count"),
            array(
                *[count_if(~col("is_latest") & (col("band") == n)) for n in buckets]
            ).alias("previous"),
            array(
                *[count_if(col("is_latest") & (col("band") == n)) for n in buckets]
            ).alias("latest"),
        )
        .withColumn("drift", when(least("previous_count", "latest_count") > 0, psi))
        .drop("previous", "latest")
    )


def reconcile_with_history(exported: DataFrame, history: DataFrame) -> DataFrame:
    """Count matched, export-only and history-only rows for each exported step.

    Each row matches at most once, so three copies on one side and two on the other give two matches.
    """
    combined = exported.select(
        *FIELDS, lit(1).alias("csv_rows"), lit(0).alias("history_rows")
    ).union(history.filter(build_step_filter(exported)).select(*FIELDS, lit(0), lit(1)))
    return (
        combined.groupBy(*FIELDS)
        .agg(*sum_columns("csv_rows", "history_rows"))
        .groupBy("step")
        .agg(
            *sum_columns("csv_rows", "history_rows"),
            F.sum(least("csv_rows", "history_rows")).alias("matched_rows"),
        )
        .filter(col("csv_rows") > 0)
        .withColumns(
            {
                "csv_only_rows": col("csv_rows") - col("matched_rows"),
                "history_only_rows": col("history_rows") - col("matched_rows"),
            }
        )
    )


def missing_from_history(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct `incoming` transactions that have a non-null step and are not in `history`.

    Aggregating the union of both sides collapses duplicates before the shuffle, which an anti join would not.
    """
    incoming = incoming.filter(col("step").isNotNull())
    combined = incoming.select(*FIELDS, lit(False).alias("held")).union(
        history.filter(build_step_filter(incoming)).select(*FIELDS, lit(True))
    )
    return (
        combined.groupBy(*FIELDS)
        .agg(F.max("held").alias("held"))
        .filter(~col("held"))
        .drop("held")
    )


def message_lateness(decoded: DataFrame) -> DataFrame:
    """Build a histogram of how many steps each message lags the maximum step seen so far in its topic partition.

    `covered_percent` is the share of messages that a stream would retain with that much allowed lateness.
    """
    messages = save(
        decoded.filter(col("step").isNotNull()).select(*MESSAGE_ID_COLUMNS, "step")
    )
    histogram = save(
        with_running_max(
            messages.rows,
            "newest",
            value="step",
            position="msg_offset",
            by=["msg_partition"],
        )
        .groupBy((col("newest") - step_as_long()).alias("lateness_steps"))
        .agg(F.count("*").alias("message_count"))
    )
    messages.discard()
    return with_running_sum(
        histogram.rows, "covered", value="message_count", position="lateness_steps"
    ).select(
        "lateness_steps",
        "message_count",
        percent("covered", lit(messages.count)).alias("covered_percent"),
    )


def message_schema_drift(payloads: DataFrame) -> DataFrame:
    """Count payloads by UTC date of `msg_time` and by each field name and value type in `members`.

    Transaction fields absent from a payload are reported as MISSING. Most payloads share one of a few schemas,
    so rows are pre-aggregated by schema before the fields are exploded.
    """
    actual_fields = map_keys("members")
    expected_fields = lit(list(FIELDS))
    missing = transform(
        array_except(expected_fields, actual_fields),
        lambda name: struct(name, lit("MISSING")),
    )
    payload_schema = concat(
        map_entries("members"),
        missing.cast("array<struct<key: string, value: string>>"),
    )
    counts = save(
        payloads.groupBy(
            utc_date(col("msg_time")).alias("arrival_date"),
            payload_schema.alias("shape"),
        )
        .count()
        .select(
            "arrival_date", "count", inline("shape").alias("member_name", "value_kind")
        )
        .groupBy("arrival_date", "member_name", "value_kind")
        .agg(
            col("member_name").isin(*FIELDS).alias("known_field"),
            F.sum("count").alias("message_count"),
        )
    ).rows
    # Every payload is counted exactly once per known field, so any one of them gives the daily total.
    totals = (
        counts.filter(col("member_name") == FIELDS[0])
        .groupBy("arrival_date")
        .agg(F.sum("message_count"))
    )
    with_totals = lookup_join(
        counts, save(totals.toDF("arrival_date", "total")), ["arrival_date"]
    )
    return with_totals.select(
        *counts.columns, percent("message_count", "total").alias("message_percent")
    )


def control_totals(outputs: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return the `row_count` and the sum of one column for each named output, for reconciliation between runs."""
    totals = [
        df.agg(
            lit(name), F.count("*"), coalesce(F.sum(column).cast("double"), lit(0.0))
        )
        for name, (df, column) in outputs.items()
    ]
    return reduce(DataFrame.union, totals).toDF(
        "output_name", "row_count", "control_total"
    )


def _row_checks() -> dict[str, Column]:
    """Return the row-level failure conditions, keyed by check name."""

    def is_malformed_name(name: Column) -> Column:
        return (name == "") | name.startswith(" ") | name.endswith(" ")

    return {
        **{f"null_{name}": col(name).isNull() for name in FIELDS},
        "negative_amount": col("amount") < 0,
        "odd_type": ~col("type").rlike(r"\A[A-Z_]+\z"),
        "odd_name": is_malformed_name(col("nameOrig"))
        | is_malformed_name(col("nameDest")),
        "odd_label": ~col("isFraud").isin(0, 1) | ~col("isFlaggedFraud").isin(0, 1),
    }
