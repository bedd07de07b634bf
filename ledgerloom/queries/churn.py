"""Streaming and batch queries for churn signals and alerts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import churn
from ledgerloom.queries.dataset import create_empty_locations, history, messages
from ledgerloom.queries.intake import DATED_MESSAGES_SQL
from ledgerloom.streaming.churn import ChurnStream, ChurnVerdictStream
from ledgerloom.streaming.replay import replay

_WINDOWED_TEMPLATE = """
SELECT *, 12 * floor(step / 12)::BIGINT - unnest([0, 12]) AS start_hour FROM ({txn}) WHERE step IS NOT NULL
"""
_FEATURES_TEMPLATE = """
SELECT {by} nameOrig AS customerId,
       to_timestamp(start_hour * 3600) AS window_start, to_timestamp((start_hour + 24) * 3600) AS window_end,
       count(*) AS window_txn_count, avg(amount) AS window_avg_amount,
       count(*) FILTER (type = 'CASH_OUT') AS cash_out_count, count(*) FILTER (type = 'PAYMENT') AS payment_count,
       count(*) FILTER (type = 'DEBIT') AS debit_count, count(*) FILTER (newbalanceOrig <= 500) AS low_balance_count,
       window_txn_count < 2 AS low_frequency, round(window_avg_amount, 9) < 20 AS low_avg_amount,
       cash_out_count = window_txn_count AS cash_out_only, low_balance_count >= 2 AS low_or_zero_balance,
       low_frequency::INT + low_avg_amount::INT + cash_out_only::INT + low_or_zero_balance::INT AS signal_count
FROM ({windowed}) GROUP BY {by} nameOrig, start_hour
"""
_ALERTS_TEMPLATE = f"""
SELECT {{by}} customerId, window_start, window_end,
       concat_ws(', ', if(low_frequency, 'LOW_FREQUENCY', NULL), if(low_avg_amount, 'LOW_AVG_AMOUNT', NULL),
                 if(cash_out_only, 'CASH_OUT_ONLY', NULL), if(low_or_zero_balance, 'LOW_OR_ZERO_BALANCE', NULL))
           AS signals,
       signal_count
FROM ({_FEATURES_TEMPLATE}) WHERE signal_count >= 2
"""
_HISTORY_WINDOWS = _WINDOWED_TEMPLATE.format(txn="SELECT * FROM txn_history")
_MESSAGE_WINDOWS = _WINDOWED_TEMPLATE.format(txn=DATED_MESSAGES_SQL)
_ON_TIME_ROWS = f"""
WITH windowed AS ({_MESSAGE_WINDOWS})
SELECT * FROM windowed w
WHERE (start_hour + 24 <= (SELECT max(step) - 1 FROM windowed WHERE batch_date < w.batch_date)) IS NOT TRUE
"""
_CUMULATIVE_ROWS = f"""
WITH counted AS ({_ON_TIME_ROWS})
SELECT counted.* REPLACE (touched.batch_date AS batch_date)
FROM (SELECT DISTINCT batch_date, nameOrig, start_hour FROM counted) touched
JOIN counted ON counted.nameOrig IS NOT DISTINCT FROM touched.nameOrig AND counted.start_hour = touched.start_hour
            AND counted.batch_date <= touched.batch_date
"""


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn metrics and signals per account and window of the history, including windows with no alert."""
    return churn.churn_features(history(spark, data_dir))


CHURN_FEATURES_SQL = _FEATURES_TEMPLATE.format(by="", windowed=_HISTORY_WINDOWS)


def churn_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill final churn alerts from the transaction history."""
    return churn.churn_alerts(history(spark, data_dir))


CHURN_ALERTS_BACKFILL_SQL = _ALERTS_TEMPLATE.format(by="", windowed=_HISTORY_WINDOWS)


def churn_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each combination of signals is followed by 72 hours of inactivity."""
    return churn.churn_alert_backtest(history(spark, data_dir))


CHURN_ALERT_BACKTEST_SQL = f"""
WITH windows AS (
    SELECT customerId, epoch(window_end) // 3600 AS end_hour, coalesce(signals, 'NO_ALERT') AS signals
    FROM ({CHURN_FEATURES_SQL}) LEFT JOIN ({CHURN_ALERTS_BACKFILL_SQL}) USING (customerId, window_end)
), outcomes AS (
    SELECT signals, NOT EXISTS (
        SELECT 1 FROM txn_history WHERE nameOrig = customerId AND step BETWEEN end_hour AND end_hour + 71
    ) AS silent
    FROM windows WHERE customerId IS NOT NULL AND end_hour + 71 <= (SELECT max(step) FROM txn_history)
)
SELECT signals, count(*) AS window_count, count(*) FILTER (silent) AS silent_count,
       silent_count / window_count * 100 AS silent_percent
FROM outcomes GROUP BY signals
"""


def churn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages as a single micro-batch, so there is no late data, and return the churn alerts."""
    job = ChurnStream(spark, create_empty_locations(spark))
    replay(messages(spark, data_dir), job, batches=1)
    return job.result().drop("batch_date")


CHURN_STREAM_SQL = _ALERTS_TEMPLATE.format(by="", windowed=_MESSAGE_WINDOWS)


def churn_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one day of messages per micro-batch and return the log of provisional churn alerts."""
    job = ChurnStream(spark, create_empty_locations(spark))
    replay(messages(spark, data_dir), job)
    return job.result()


CHURN_ALERT_LOG_SQL = _ALERTS_TEMPLATE.format(
    by="batch_date,", windowed=_CUMULATIVE_ROWS
)


def churn_stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one day of messages per micro-batch and return the final alerts for windows closed by the watermark."""
    job = ChurnVerdictStream(spark, create_empty_locations(spark))
    replay(messages(spark, data_dir), job)
    return job.result()


CHURN_STREAM_CLOSED_WINDOWS_SQL = f"""
SELECT * FROM ({_ALERTS_TEMPLATE.format(by="", windowed=_ON_TIME_ROWS)})
WHERE epoch(window_end) / 3600 <= (SELECT max(step) - 1 FROM ({DATED_MESSAGES_SQL}))
"""
