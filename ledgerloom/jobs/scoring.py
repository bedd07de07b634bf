"""Scheduled scoring jobs: risk scoring, risk backfill, and full or incremental lifetime value scoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright

from ledgerloom.locations import VALUE_TABLE, Locations
from ledgerloom.operators import lifetime_value, risk
from ledgerloom.operators.compliance import daily_summary
from ledgerloom.operators.periods import require_latest_step, require_steps
from ledgerloom.plans.scratch import save
from ledgerloom.rules import RiskPolicy, ValuePolicy
from ledgerloom.session import run_concurrently
from ledgerloom.sources.batch_log import BatchLog, RunningTotals
from ledgerloom.sources.catalog import read_table, register_table
from ledgerloom.sources.history import read_history
from ledgerloom.sources.messages import decode_transactions
from ledgerloom.sources.results import overwrite_partitions_and_read, overwrite_table

log = logging.getLogger(__name__)

VERIFIED_ROWS = 10
PRODUCT_TOTALS_SCHEMA = (
    "customerId string, type string, transaction_count long, total_amount double, fraud_count long, "
    "last_active_step int"
)


def score_risk(
    spark: SparkSession, at: Locations, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Overwrite the risk scores and the daily summary, and return the scores."""
    txn = read_history(spark, at.history)
    as_of_step = require_latest_step(txn)
    log.info(
        "Scoring risk over steps %d to %d.",
        as_of_step - policy.window_steps + 1,
        as_of_step,
    )
    scores, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            risk.risk_scores(txn, policy, as_of_step), at.path("risk_scores")
        ),
        lambda: _overwrite_daily_summary(txn, at),
    )
    return scores


def summarize_history(spark: SparkSession, at: Locations) -> DataFrame:
    """Overwrite only the daily summary."""
    txn = read_history(spark, at.history)
    require_steps(txn)
    return _overwrite_daily_summary(txn, at)


def backfill_risk(
    spark: SparkSession, at: Locations, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Write daily risk scores partitioned by `as_of_step`, overwriting existing partitions for the same steps."""
    scores = risk.risk_score_history(read_history(spark, at.history), policy)
    return overwrite_partitions_and_read(
        scores, at.path("risk_score_history"), "as_of_step"
    )


def score_lifetime_value(
    spark: SparkSession, at: Locations, policy: ValuePolicy = ValuePolicy()
) -> DataFrame:
    """Overwrite the lifetime value scores, publish them as a catalog table and return that table."""
    txn = read_history(spark, at.history)
    require_steps(txn)
    return _publish_lifetime_value(lifetime_value.clv_scores(txn, policy), at)


def refresh_lifetime_value(
    spark: SparkSession,
    at: Locations,
    messages: DataFrame,
    policy: ValuePolicy = ValuePolicy(),
) -> DataFrame:
    """Merge new `messages` into the running account totals, then rebuild the scores and their catalog table.

    Returns each account's raw metrics and score.

    Only the first run reads the history. A bitmap log of processed offsets makes replaying messages idempotent.
    The log is written before the totals, and its entries are ignored until the matching totals are committed.
    """
    totals_path = at.path("clv_totals")
    totals = RunningTotals(
        spark, totals_path, PRODUCT_TOTALS_SCHEMA, lifetime_value.merge_product_totals
    )
    offset_log = BatchLog(
        spark, f"{totals_path}/applied", "msg_partition long, word long, bits long"
    )
    if totals.last_batch_id() is None:
        totals.seed(lifetime_value.product_totals(read_history(spark, at.history)))
    batch_id = totals.last_batch_id() + 1

    unprocessed = _filter_unprocessed_messages(
        messages, offset_log.read().filter(col("batch_id") < batch_id)
    )
    new_txn = save(
        decode_transactions(unprocessed, keep=["msg_partition", "word", "bit"])
    )
    if new_txn.count:
        offset_log.write(
            batch_id,
            new_txn.rows.groupBy("msg_partition", "word").agg(
                bit_or("bit").alias("bits")
            ),
        )
        totals.add(batch_id, lifetime_value.product_totals(new_txn.rows))
    new_txn.discard()
    log.info("Applied %d new messages to the account totals.", new_txn.count)

    scores = lifetime_value.with_value_scores(
        lifetime_value.account_metrics(totals.read()), policy
    )
    scores = overwrite_table(scores, at.path("clv_metrics"))
    _publish_lifetime_value(scores.select(*lifetime_value.SCORE_COLUMNS), at)
    return scores.select("customerId", *lifetime_value.METRICS, "clv_score", "clv_tier")


def _publish_lifetime_value(scores: DataFrame, at: Locations) -> DataFrame:
    spark = scores.sparkSession
    table_name = at.table(VALUE_TABLE)
    stored_scores = overwrite_table(scores, at.path("clv_scores"))
    register_table(
        spark,
        table_name,
        at.path("clv_scores"),
        stored_scores.schema,
        database_path=at.path("database"),
    )
    table = read_table(spark, table_name)
    log.info("Read %d rows back from %s.", len(table.take(VERIFIED_ROWS)), table_name)
    return table


def _overwrite_daily_summary(txn: DataFrame, at: Locations) -> DataFrame:
    return overwrite_table(daily_summary(txn), at.path("daily_summary"))


def _filter_unprocessed_messages(
    messages: DataFrame, offset_bitmaps: DataFrame
) -> DataFrame:
    """Return messages whose offset bit is unset, with the `bit` mask and the index of its 64-bit `word`."""
    processed_offsets = offset_bitmaps.groupBy("msg_partition", "word").agg(
        bit_or("bits").alias("bits")
    )
    return (
        messages.withColumns(
            {
                "word": shiftright("msg_offset", 6),
                "bit": expr("1L << int(msg_offset & 63)"),
            }
        )
        .join(processed_offsets, ["msg_partition", "word"], "left")
        .filter(coalesce("bits", lit(0)).bitwiseAND(col("bit")) == 0)
    )
