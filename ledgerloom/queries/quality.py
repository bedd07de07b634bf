"""Data quality checks on the stored transaction history."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import balances, quality
from ledgerloom.queries.dataset import history
from ledgerloom.schema import FIELDS

_NULL_COUNTS = ", ".join(f"count(*) - count({name}) AS null_{name}" for name in FIELDS)


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and rows with nulls, malformed strings, negative amounts or invalid labels."""
    return quality.history_quality_report(history(spark, data_dir))


HISTORY_QUALITY_REPORT_SQL = f"""
WITH counts AS (
    SELECT count(*) AS all_rows, {_NULL_COUNTS},
           count(*) FILTER (amount < 0) AS negative_amount,
           count(*) FILTER (NOT regexp_full_match(type, '[A-Z_]+')) AS odd_type,
           count(*) FILTER ('' IN (nameOrig, nameDest) OR nameOrig <> trim(nameOrig, ' ')
                            OR nameDest <> trim(nameDest, ' ')) AS odd_name,
           count(*) FILTER (isFraud NOT IN (0, 1) OR isFlaggedFraud NOT IN (0, 1)) AS odd_label,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_history)) AS repeated_row
    FROM txn_history
)
SELECT check_name, failing_rows, coalesce(failing_rows / nullif(all_rows, 0) * 100, 0) AS failing_percent
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME check_name VALUE failing_rows)
"""


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions, which inflate downstream aggregates."""
    return quality.repeated_transactions(history(spark, data_dir))


REPEATED_TRANSACTIONS_SQL = (
    "SELECT *, count(*) AS copies FROM txn_history GROUP BY ALL HAVING copies > 1"
)


def balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount does not match the change in the sender's balance."""
    return balances.balance_mismatches(history(spark, data_dir))


BALANCE_MISMATCHES_SQL = """
SELECT step, type, nameOrig, amount, oldbalanceOrg, newbalanceOrig,
       round(abs(newbalanceOrig - oldbalanceOrg) - abs(amount), 2) AS difference
FROM txn_history WHERE difference <> 0
"""


def balance_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with balance discontinuities, which suggest missing or duplicate transactions."""
    return balances.balance_chain_breaks(history(spark, data_dir))


BALANCE_CHAIN_BREAKS_SQL = """
WITH entries AS (
    SELECT nameOrig AS account, oldbalanceOrg AS opening, newbalanceOrig AS closing, amount FROM txn_history
    UNION ALL SELECT nameDest, oldbalanceDest, nullif(newbalanceDest, 0), amount FROM txn_history
), changes AS (SELECT * FROM entries WHERE account IS NOT NULL AND opening <> closing),
unreported AS (SELECT * FROM entries WHERE amount IS DISTINCT FROM 0 EXCEPT ALL SELECT * FROM changes),
starts AS (SELECT account, opening FROM changes EXCEPT ALL SELECT account, closing FROM changes)
SELECT account, (SELECT count(*) FROM changes WHERE account = starts.account) AS entry_count,
       (SELECT count(*) FROM unreported WHERE account = starts.account) AS unreported_count,
       count(*) - 1 - (SELECT count(*) FROM unreported WHERE account = starts.account) AS break_count
FROM starts GROUP BY account HAVING break_count > 0
"""


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure amount drift per type between the last two weeks, using the population stability index (PSI)."""
    return quality.amount_drift(history(spark, data_dir))


AMOUNT_DRIFT_SQL = """
WITH recent AS (
    SELECT type, amount, ((SELECT max(step) FROM txn_history) - step) // 168 AS week FROM txn_history
    WHERE amount IS NOT NULL AND week < 2
), banded AS (
    SELECT type, week, unnest(['-inf'::DOUBLE, 0, 10, 1e2, 1e3, 1e4, 1e5, 1e6]) AS low,
           unnest([0, 10, 1e2, 1e3, 1e4, 1e5, 1e6, 'inf'::DOUBLE]) AS high, amount
    FROM recent
), shares AS (
    SELECT type, count(*) FILTER (week = 1) AS previous_count, count(*) FILTER (week = 0) AS latest_count,
           (count(*) FILTER (week = 1 AND amount >= low AND amount < high) + 0.5) / (previous_count + 4) AS earlier,
           (count(*) FILTER (week = 0 AND amount >= low AND amount < high) + 0.5) / (latest_count + 4) AS later
    FROM banded GROUP BY type, low
)
SELECT type, previous_count, latest_count,
       CASE WHEN previous_count * latest_count > 0 THEN sum((later - earlier) * ln(later / earlier)) END AS drift
FROM shares GROUP BY type, previous_count, latest_count
"""
