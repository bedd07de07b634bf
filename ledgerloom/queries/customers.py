"""Customer views that combine profiles, scores and alerts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.marts import build_customer_table
from ledgerloom.operators import balances, boards, customers
from ledgerloom.queries.churn import CHURN_ALERTS_BACKFILL_SQL, CHURN_STREAM_SQL
from ledgerloom.queries.dataset import (
    history,
    create_dataset_locations,
    messages,
    profiles,
)
from ledgerloom.queries.reports import CUSTOMER_FRAUD_SUMMARY_SQL, DORMANCY_REPORT_SQL
from ledgerloom.queries.scores import CLV_SCORES_SQL, RISK_SCORES_SQL
from ledgerloom.sources.messages import decode_transactions


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return profiles enriched with risk, lifetime value, fraud totals, dormancy and churn alerts."""
    return build_customer_table(spark, create_dataset_locations(spark, data_dir))


CUSTOMER_360_SQL = f"""
SELECT customerId, name, segment, balance, risk_score, risk_tier, clv_score, clv_tier,
       coalesce(totals.transaction_count, 0) AS transaction_count, total_amount,
       coalesce(fraud_count, 0) AS fraud_count, severity, coalesce(windows, 0) AS churn_alert_windows
FROM customer_profiles
LEFT JOIN ({RISK_SCORES_SQL}) USING (customerId)
LEFT JOIN ({CLV_SCORES_SQL}) USING (customerId)
LEFT JOIN ({CUSTOMER_FRAUD_SUMMARY_SQL}) totals USING (customerId)
LEFT JOIN ({DORMANCY_REPORT_SQL}) USING (customerId)
LEFT JOIN (SELECT customerId, count(*) AS windows FROM ({CHURN_ALERTS_BACKFILL_SQL}) GROUP BY 1) USING (customerId)
"""


def customer_segment_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts, balances, scores, dormancy, churn and fraud by segment and region."""
    return boards.customer_segment_board(
        profiles(spark, data_dir), history(spark, data_dir)
    )


CUSTOMER_SEGMENT_BOARD_SQL = f"""
SELECT segment, region, count(*) AS customer_count, count(*) FILTER (transaction_count > 0) AS active_count,
       count(severity) AS dormant_count, count(*) FILTER (churn_alert_windows > 0) AS churn_alerted_count,
       count(*) FILTER (fraud_count > 0) AS fraud_customer_count, sum(balance) AS total_balance,
       avg(risk_score) AS avg_risk_score, avg(clv_score) AS avg_clv_score
FROM ({CUSTOMER_360_SQL}) JOIN (SELECT customerId, address.region FROM customer_profiles) USING (customerId)
GROUP BY ALL
"""


def risk_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account counts, transaction amounts and fraud by risk tier and lifetime value tier."""
    return boards.risk_value_matrix(history(spark, data_dir))


RISK_VALUE_MATRIX_SQL = f"""
SELECT coalesce(risk_tier, 'Unscored') AS risk_tier, clv_tier, count(*) AS account_count,
       sum(total_amount) AS total_amount, count(*) FILTER (fraud_count > 0) AS fraud_account_count
FROM ({CLV_SCORES_SQL}) worth
JOIN ({CUSTOMER_FRAUD_SUMMARY_SQL}) totals ON totals.customerId IS NOT DISTINCT FROM worth.customerId
LEFT JOIN ({RISK_SCORES_SQL}) risk ON risk.customerId IS NOT DISTINCT FROM worth.customerId
GROUP BY ALL
"""


def retention_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valuable accounts, based on historical lifetime value, whose topic messages trigger churn alerts."""
    recent_txn = decode_transactions(messages(spark, data_dir))
    return customers.retention_watchlist(
        profiles(spark, data_dir), history(spark, data_dir), recent_txn
    )


RETENTION_WATCHLIST_SQL = f"""
SELECT customerId, name, segment, clv_score, clv_tier, count(*) AS alert_windows,
       max(window_start) AS last_window_start, arg_max(signals, window_start) AS last_signals
FROM ({CLV_SCORES_SQL}) JOIN ({CHURN_STREAM_SQL}) USING (customerId) LEFT JOIN customer_profiles USING (customerId)
WHERE clv_tier <> 'At Risk' GROUP BY ALL
"""


def profile_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who send transactions but have no profile, and profiles with no outgoing transactions."""
    return customers.profile_coverage_gaps(
        profiles(spark, data_dir), history(spark, data_dir)
    )


PROFILE_COVERAGE_GAPS_SQL = """
WITH gaps AS (
    SELECT DISTINCT nameOrig AS customerId, 'NO_PROFILE' AS gap
    FROM txn_history ANTI JOIN customer_profiles p ON nameOrig = p.customerId WHERE nameOrig LIKE 'C%'
    UNION ALL
    SELECT customerId, 'NO_ACTIVITY' FROM customer_profiles ANTI JOIN txn_history ON nameOrig = customerId
)
SELECT *, (SELECT count(*) FROM txn_history WHERE nameOrig = customerId) AS sent_count,
       (SELECT count(*) FROM txn_history WHERE nameDest = customerId) AS received_count
FROM gaps
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention rates for customer cohorts grouped by first active day."""
    return customers.cohort_retention(history(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH days AS (
    SELECT nameOrig, floor(step / 24)::INTEGER AS day FROM txn_history WHERE nameOrig LIKE 'C%' AND step IS NOT NULL
), cohorts AS (
    SELECT nameOrig, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM days GROUP BY nameOrig
)
SELECT cohort_day, day - cohort_day AS day_offset, count(DISTINCT nameOrig) AS active_accounts, cohort_size,
       active_accounts / cohort_size * 100 AS retained_percent
FROM days JOIN cohorts USING (nameOrig) GROUP BY cohort_day, day_offset, cohort_size
"""


def peer_group_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each customer's log spend over the last seven days within their segment and region."""
    return customers.peer_group_deviation(
        profiles(spark, data_dir), history(spark, data_dir)
    )


PEER_GROUP_DEVIATION_SQL = """
WITH sent AS (
    SELECT customerId, segment, address.region AS region, round(sum(amount), 2) AS total_amount
    FROM customer_profiles JOIN txn_history ON nameOrig = customerId
    WHERE step > (SELECT max(step) FROM txn_history) - 168 GROUP BY ALL HAVING total_amount > 0
)
SELECT *, count(*) OVER peers AS peer_count, exp(avg(ln(total_amount)) OVER peers) AS typical_amount,
       ln(total_amount / typical_amount) / nullif(stddev(ln(total_amount)) OVER peers, 0) AS deviation
FROM sent WINDOW peers AS (PARTITION BY segment, region)
"""


def average_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's time-weighted average balance and low-balance hours over the last seven days."""
    return balances.average_balances(history(spark, data_dir))


AVERAGE_BALANCES_SQL = """
WITH entries AS (
    SELECT nameOrig AS customerId, step, oldbalanceOrg AS opening, newbalanceOrig AS closing FROM txn_history
    UNION ALL SELECT nameDest, step, oldbalanceDest, newbalanceDest FROM txn_history WHERE newbalanceDest <> 0
), known AS (SELECT * FROM entries WHERE customerId LIKE 'C%' AND step IS NOT NULL AND closing IS NOT NULL),
ends AS (SELECT customerId, step, closing FROM known EXCEPT ALL SELECT customerId, step, opening FROM known),
reported AS (
    SELECT customerId, step, coalesce(min(closing) FILTER (is_end), min(closing)) AS balance
    FROM (SELECT *, true AS is_end FROM ends UNION ALL SELECT customerId, step, closing, false FROM known) GROUP BY ALL
), hours AS (
    SELECT customerId, (SELECT max(step) FROM txn_history) - unnest(range(168)) AS step
    FROM (SELECT DISTINCT customerId FROM reported)
)
SELECT customerId, avg(balance) AS average_balance, min(balance) AS lowest_balance, count(*) AS known_hours,
       count(*) FILTER (balance <= 500) AS low_hours
FROM hours ASOF JOIN reported USING (customerId, step) GROUP BY customerId
"""
