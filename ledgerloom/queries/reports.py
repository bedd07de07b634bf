"""Compliance, fraud and dormancy reports, and approximate aggregates for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.archive import register_history
from ledgerloom.jobs.reports import run_report
from ledgerloom.jobs.scoring import summarize_history
from ledgerloom.operators import boards, compliance, dormancy, estimates
from ledgerloom.queries.dataset import history, create_dataset_locations, messages
from ledgerloom.queries.intake import DATED_MESSAGES_SQL, HISTORY_AND_MESSAGES_SQL
from ledgerloom.queries.scores import RISK_SCORES_SQL
from ledgerloom.streaming.dormancy import DormancyStream
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.totals import SummaryStream

_TOTALS = "count(*) AS transaction_volume, sum(amount) AS total_amount, count(*) FILTER (isFraud = 1) AS fraud_count"
_RATE = "count(*) FILTER (isFraud = 1) / count(*) * 100 AS fraud_rate"
_LATEST = "(SELECT max(step) FROM txn_history)"


def _run_report(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    """Register the dataset's history as an external table and run the given report on it."""
    locations = create_dataset_locations(spark, data_dir)
    register_history(spark, locations)
    return run_report(spark, locations, mode)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transaction volume, total amount and labelled fraud count by type and step."""
    return summarize_history(spark, create_dataset_locations(spark, data_dir))


DAILY_SUMMARY_SQL = f"SELECT type, step, {_TOTALS} FROM txn_history GROUP BY ALL"


def summary_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten summary rows in chronological order."""
    return compliance.earliest_summary_rows(
        compliance.daily_summary(history(spark, data_dir))
    )


SUMMARY_HEAD_SQL = f"""
SELECT (row_number() OVER (ORDER BY step NULLS FIRST, type NULLS FIRST))::INTEGER AS rank_no, *
FROM ({DAILY_SUMMARY_SQL}) QUALIFY rank_no <= 10
"""


def daily_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic on top of the history, restarting halfway, and return the updated summary table."""
    job = SummaryStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job, batches=2)
    return job.result()


DAILY_SUMMARY_STREAM_SQL = (
    f"SELECT type, step, {_TOTALS} FROM ({HISTORY_AND_MESSAGES_SQL}) GROUP BY ALL"
)


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the compliance report: totals and fraud rate per type for the last seven days."""
    return _run_report(spark, data_dir, "compliance")


COMPLIANCE_SUMMARY_SQL = f"""
SELECT type, {_TOTALS}, {_RATE}, {_LATEST} - 167 AS window_start_step, {_LATEST} AS window_end_step
FROM txn_history WHERE step >= {_LATEST} - 167 GROUP BY type
"""


def rolling_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day compliance metrics as of each hour."""
    return compliance.rolling_compliance(history(spark, data_dir))


ROLLING_COMPLIANCE_SQL = f"""
SELECT window_end_step, type, window_end_step - 167 AS window_start_step, count(*) AS transaction_volume,
       round(fsum(amount), 2) AS total_amount, count(*) FILTER (isFraud = 1) AS fraud_count, {_RATE}
FROM txn_history JOIN (SELECT DISTINCT step AS window_end_step FROM txn_history)
     ON step BETWEEN window_end_step - 167 AND window_end_step
GROUP BY window_end_step, type
"""


def risk_compliance_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last seven days of transactions by risk tier and type, with subtotals."""
    return boards.risk_compliance_board(history(spark, data_dir))


RISK_COMPLIANCE_BOARD_SQL = f"""
SELECT CASE grouping(risk_tier, type) WHEN 0 THEN 'tier_type' WHEN 1 THEN 'tier' WHEN 2 THEN 'type'
            ELSE 'all' END AS grain,
       risk_tier, type, count(DISTINCT [nameOrig]) AS account_count, {_TOTALS}, {_RATE}
FROM txn_history JOIN ({RISK_SCORES_SQL}) ON nameOrig IS NOT DISTINCT FROM customerId
WHERE step >= {_LATEST} - 167
GROUP BY CUBE (risk_tier, type) HAVING count(*) > 0
"""


def customer_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer fraud report: totals and fraud rate per sender."""
    return _run_report(spark, data_dir, "customer_fraud")


CUSTOMER_FRAUD_SUMMARY_SQL = f"""
SELECT nameOrig AS customerId, count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (isFraud = 1) AS fraud_count, {_RATE}
FROM txn_history GROUP BY nameOrig
"""


def dormancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dormancy report: previously active customers with no outgoing transactions for over 72 hours."""
    return _run_report(spark, data_dir, "dormancy")


DORMANCY_REPORT_SQL = f"""
SELECT customerId, last_active_step, transaction_count, latest - last_active_step AS inactivity_steps,
       CASE WHEN inactivity_steps <= 120 THEN 'Dormant' ELSE 'Severely Dormant' END AS severity,
       latest AS max_dataset_step
FROM (
    SELECT nameOrig AS customerId, max(step) AS last_active_step, count(*) AS transaction_count,
           {_LATEST} AS latest
    FROM txn_history WHERE nameOrig LIKE 'C%' GROUP BY nameOrig
)
WHERE transaction_count >= 5 AND inactivity_steps > 72
"""


def most_dormant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty dormant customers who have been inactive the longest."""
    return dormancy.most_dormant(dormancy.dormancy_report(history(spark, data_dir)))


MOST_DORMANT_SQL = f"""
SELECT (row_number() OVER (ORDER BY inactivity_steps DESC, customerId))::INTEGER AS rank_no, *
FROM ({DORMANCY_REPORT_SQL}) QUALIFY rank_no <= 20
"""


def dormancy_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reactivation of a dormant customer, with the amount sent in that hour."""
    return dormancy.dormancy_reactivations(history(spark, data_dir))


DORMANCY_REACTIVATIONS_SQL = """
WITH hours AS (
    SELECT nameOrig AS customerId, lag(step) OVER (PARTITION BY nameOrig ORDER BY step) AS last_active_step,
           step AS return_step, sum(amount) AS return_amount
    FROM txn_history WHERE nameOrig LIKE 'C%' AND step IS NOT NULL GROUP BY nameOrig, step
)
SELECT customerId, last_active_step, return_step, return_step - last_active_step AS gap_steps,
       CASE WHEN gap_steps <= 120 THEN 'Dormant' ELSE 'Severely Dormant' END AS severity, return_amount
FROM hours
WHERE gap_steps > 72
  AND (SELECT count(*) FROM txn_history WHERE nameOrig = customerId AND step <= last_active_step) >= 5
"""


def dormancy_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of established customers' inactivity periods, in days."""
    return dormancy.dormancy_return_curve(history(spark, data_dir))


DORMANCY_RETURN_CURVE_SQL = f"""
WITH sent AS (SELECT nameOrig, step FROM txn_history WHERE nameOrig LIKE 'C%' AND step IS NOT NULL),
silences AS (
    SELECT min(sent.step) FILTER (sent.step > hours.step) AS return_step,
           (coalesce(return_step, {_LATEST}) - hours.step) // 24 AS idle_days
    FROM (SELECT DISTINCT * FROM sent) hours JOIN sent USING (nameOrig)
    GROUP BY nameOrig, hours.step HAVING count(*) FILTER (sent.step <= hours.step) >= 5
), days AS (
    SELECT idle_days, (SELECT count(*) FROM silences WHERE idle_days >= s.idle_days) AS reached_count,
           count(return_step) AS returned_count, count(*) - count(return_step) AS ongoing_count
    FROM silences s GROUP BY idle_days
)
SELECT *, product(1 - returned_count / reached_count) OVER (ORDER BY idle_days) * 100 AS silent_percent FROM days
"""


def dormancy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic on top of the history in daily micro-batches and return the dormancy status change log."""
    job = DormancyStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job)
    return job.result()


DORMANCY_STREAM_SQL = f"""
WITH arrived AS (
    SELECT nameOrig, step, batch_date AS arrival FROM ({DATED_MESSAGES_SQL})
    UNION ALL SELECT nameOrig, step, DATE '-infinity' FROM txn_history
), known AS (
    SELECT batch_date, nameOrig AS customerId, count(*) AS sent, max(step) AS last_active_step,
           max(max(step)) OVER (PARTITION BY batch_date) - max(step) AS idle
    FROM arrived JOIN (SELECT DISTINCT arrival AS batch_date FROM arrived) ON arrival <= batch_date
    GROUP BY batch_date, nameOrig
), judged AS (
    SELECT *, CASE WHEN sent >= 5 AND idle > 120 THEN 'Severely Dormant'
                   WHEN sent >= 5 AND idle > 72 THEN 'Dormant' ELSE 'Not Dormant' END AS new_status
    FROM known WHERE customerId LIKE 'C%'
)
SELECT batch_date, customerId,
       lag(new_status, 1, 'Not Dormant') OVER (PARTITION BY customerId ORDER BY batch_date) AS old_status,
       new_status, last_active_step
FROM judged QUALIFY isfinite(batch_date) AND old_status <> new_status
"""


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active account counts."""
    return estimates.active_accounts(history(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts by type, for setting alert thresholds."""
    return estimates.amount_quantiles(history(spark, data_dir))


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that receive at least 0.1% of all transactions."""
    return estimates.heavy_receivers(history(spark, data_dir))
