"""Streaming and batch fraud alerts, and evaluation of the fraud rule."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import boards, fraud, investigations, laundering
from ledgerloom.queries.dataset import history, create_dataset_locations, messages
from ledgerloom.queries.intake import DATED_MESSAGES_SQL, FIELD_LIST
from ledgerloom.queries.scores import RISK_SCORES_SQL
from ledgerloom.streaming.cases import FraudCaseStream
from ledgerloom.streaming.fraud import EnrichedFraudStream, FraudStream
from ledgerloom.streaming.mules import MuleStream
from ledgerloom.streaming.replay import replay

_PATTERN = "type IN ('TRANSFER', 'CASH_OUT') AND newbalanceDest = 0"
_RULE = f"({_PATTERN} AND amount > 200000)"


def flag_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical transactions that match the fraud rule, for backfilling alerts."""
    return fraud.flag_fraud(history(spark, data_dir))


FLAG_FRAUD_SQL = f"SELECT * FROM txn_history WHERE {_RULE}"


def fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages through the fraud stream, restarting halfway, and return the alert topic's records."""
    job = FraudStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job, batches=2)
    return job.result()


FRAUD_STREAM_SQL = f"SELECT nameOrig AS alert_key, {FIELD_LIST} FROM ({DATED_MESSAGES_SQL}) WHERE {_RULE}"


def fraud_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in daily micro-batches and return the fraud stream's metrics log."""
    job = FraudStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job)
    return job.metrics.read()


FRAUD_STREAM_METRICS_SQL = f"""
SELECT row_number() OVER (ORDER BY batch_date) - 1 AS batch_id, count(*) AS total_count,
       count(*) FILTER {_RULE} AS flagged_count, flagged_count / total_count * 100 AS fraud_rate
FROM ({DATED_MESSAGES_SQL}) GROUP BY batch_date
"""


def fraud_stream_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming alerts with sender profile, sender risk and receiver fraud count, restarting halfway."""
    job = EnrichedFraudStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job, batches=2)
    return job.result()


FRAUD_STREAM_ENRICHED_SQL = f"""
WITH alerts AS (SELECT *, nameOrig AS customerId FROM ({DATED_MESSAGES_SQL}) WHERE {_RULE})
SELECT msg_partition, msg_offset, step, amount, customerId, nameDest, name, segment, risk_score, risk_tier,
       (SELECT count(*) FROM txn_history WHERE isFraud = 1 AND nameDest = alerts.nameDest) AS receiver_fraud_count
FROM alerts LEFT JOIN customer_profiles USING (customerId) LEFT JOIN ({RISK_SCORES_SQL}) USING (customerId)
"""


def transfer_cash_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers cashed out in full within 24 hours, restarting the stream halfway."""
    job = MuleStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job, batches=2)
    return job.result()


TRANSFER_CASH_OUT_STREAM_SQL = f"""
WITH decoded AS ({DATED_MESSAGES_SQL})
SELECT t.msg_partition AS transfer_partition, t.msg_offset AS transfer_offset,
       c.msg_partition AS cash_out_partition, c.msg_offset AS cash_out_offset,
       t.nameOrig AS source_account, t.nameDest AS via_account, t.amount,
       t.step AS transfer_step, c.step AS cash_out_step
FROM decoded t JOIN decoded c ON t.nameDest = c.nameOrig AND t.amount = c.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.step - t.step BETWEEN 0 AND 24
"""


def fraud_alert_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alert counts, flagged amounts, flagged accounts and confirmed fraud by day and type."""
    return boards.fraud_alert_board(history(spark, data_dir))


FRAUD_ALERT_BOARD_SQL = f"""
SELECT floor(step / 24)::INTEGER AS day_no, type, count(*) AS transaction_count,
       count(*) FILTER {_RULE} AS flagged_count, coalesce(sum(amount) FILTER {_RULE}, 0) AS flagged_amount,
       count(DISTINCT nameOrig) FILTER {_RULE} AS flagged_accounts,
       count(*) FILTER ({_RULE} AND isFraud = 1) AS confirmed_count,
       flagged_count / transaction_count * 100 AS flagged_percent
FROM txn_history WHERE type IN ('TRANSFER', 'CASH_OUT') GROUP BY day_no, type
"""


def fraud_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the sender's prior-week activity and whether they had paid the receiver before."""
    return investigations.fraud_alert_context(history(spark, data_dir))


FRAUD_ALERT_CONTEXT_SQL = f"""
SELECT a.step, a.type, a.amount, a.nameOrig, a.nameDest, prior.*,
       EXISTS (SELECT 1 FROM txn_history WHERE nameOrig = a.nameOrig AND nameDest = a.nameDest AND step < a.step)
           AS known_receiver
FROM ({FLAG_FRAUD_SQL}) a JOIN LATERAL (
    SELECT count(*) AS prior_count, avg(amount) AS prior_avg_amount
    FROM txn_history WHERE nameOrig = a.nameOrig AND step BETWEEN a.step - 168 AND a.step - 1
) prior ON true
"""


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's alerts into cases that close after 24 hours without an alert."""
    return investigations.fraud_cases(history(spark, data_dir))


FRAUD_CASES_SQL = f"""
WITH alerts AS ({FLAG_FRAUD_SQL}),
openings AS (
    SELECT DISTINCT nameOrig, step FROM alerts a WHERE NOT EXISTS (
        SELECT 1 FROM alerts WHERE nameOrig IS NOT DISTINCT FROM a.nameOrig AND step BETWEEN a.step - 24 AND a.step - 1
    )
)
SELECT nameOrig AS customerId,
       (SELECT count(*) FROM openings
        WHERE nameOrig IS NOT DISTINCT FROM alerts.nameOrig AND (step IS NULL OR step <= alerts.step)) AS case_no,
       min(step) AS first_step, max(step) AS last_step, count(*) AS alert_count, sum(amount) AS total_amount,
       count(*) FILTER (isFraud = 1) AS fraud_count
FROM alerts GROUP BY customerId, case_no
"""


def fraud_case_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages in a single batch and return the closed fraud cases."""
    job = FraudCaseStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job, batches=1)
    return job.result()


FRAUD_CASE_STREAM_SQL = f"""
WITH txn_history AS ({DATED_MESSAGES_SQL})
SELECT * EXCLUDE (case_no) FROM ({FRAUD_CASES_SQL})
WHERE last_step + 48 <= (SELECT max(step) FROM txn_history WHERE step <= (SELECT median(step) + 720 FROM txn_history))
"""


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants paid by significantly more victims than expected in the week before the fraud."""
    return investigations.compromised_merchants(history(spark, data_dir))


COMPROMISED_MERCHANTS_SQL = """
WITH purchases AS (
    SELECT *, (SELECT min(step) FROM txn_history WHERE isFraud = 1 AND nameOrig = p.nameOrig) - step AS lead
    FROM txn_history p
    WHERE type IN ('PAYMENT', 'DEBIT') AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL
), merchants AS (
    SELECT nameDest AS merchant, count(DISTINCT nameOrig) AS payer_count,
           count(DISTINCT nameOrig) FILTER (lead BETWEEN 1 AND 168) AS victim_count
    FROM purchases GROUP BY nameDest
)
SELECT *, payer_count * sum(victim_count) OVER () / sum(payer_count) OVER () AS expected_victims,
       count(*) OVER () * (expected_victims / victim_count) ** victim_count
           * ((payer_count - expected_victims) / (payer_count - victim_count)) ** (payer_count - victim_count)
           AS p_value
FROM merchants QUALIFY victim_count > expected_victims AND p_value <= 0.05
"""


def pass_through_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that forward a large inflow within a day, even if split, pooled or net of a commission."""
    return laundering.pass_through_alerts(history(spark, data_dir))


def funnel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers who received transfers from five or more new senders within a day."""
    return laundering.funnel_alerts(history(spark, data_dir))


FUNNEL_ALERTS_SQL = """
WITH firsts AS (
    SELECT nameDest AS account, min(step) AS step FROM txn_history
    WHERE type = 'TRANSFER' AND nameDest LIKE 'C%' AND nameOrig <> nameDest GROUP BY nameOrig, nameDest
)
SELECT hours.account, hours.step, count(*) FILTER (firsts.step >= hours.step - 24) AS new_senders,
       count(*) AS total_new_senders
FROM (SELECT DISTINCT * FROM firsts) hours JOIN firsts ON firsts.account = hours.account AND firsts.step <= hours.step
GROUP BY hours.account, hours.step HAVING new_senders >= 5
"""


def split_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: senders who split a large amount over 24 hours to avoid the fraud rule's threshold."""
    return fraud.split_amount_alerts(history(spark, data_dir))


SPLIT_AMOUNT_ALERTS_SQL = f"""
WITH pieces AS (SELECT * FROM txn_history WHERE {_PATTERN} AND amount > 0 AND amount <= 200000)
SELECT hours.nameOrig AS customerId, hours.step, count(*) AS piece_count, round(sum(amount), 2) AS total_amount
FROM (SELECT DISTINCT nameOrig, step FROM pieces) hours
JOIN pieces ON pieces.nameOrig = hours.nameOrig AND pieces.step BETWEEN hours.step - 23 AND hours.step
GROUP BY ALL HAVING total_amount > 200000
"""


def fraud_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fraud rule and the source system's flag against the investigators' labels."""
    return fraud.fraud_rule_evaluation(history(spark, data_dir))


FRAUD_RULE_EVALUATION_SQL = f"""
WITH verdicts AS (
    SELECT unnest(['rule', 'source_flag']) AS detector,
           unnest([{_RULE} IS TRUE, (isFlaggedFraud = 1) IS TRUE]) AS flagged, (isFraud = 1) IS TRUE AS fraud, amount
    FROM txn_history
)
SELECT detector, count(*) FILTER (flagged AND fraud) AS true_positives,
       count(*) FILTER (flagged AND NOT fraud) AS false_positives,
       count(*) FILTER (NOT flagged AND fraud) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_share,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_share,
       coalesce(sum(amount) FILTER (flagged AND fraud), 0) AS caught_amount,
       coalesce(sum(amount) FILTER (NOT flagged AND fraud), 0) AS missed_amount
FROM (VALUES ('rule'), ('source_flag')) detectors(detector) LEFT JOIN verdicts USING (detector) GROUP BY detector
"""


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rule's alert volume, precision and recall over a range of amount thresholds."""
    return fraud.fraud_threshold_sweep(history(spark, data_dir))


FRAUD_THRESHOLD_SWEEP_SQL = f"""
SELECT min_amount, count(amount) AS flagged_count, count(*) FILTER (isFraud = 1) AS true_positives,
       true_positives / nullif(flagged_count, 0) AS precision_share,
       true_positives / nullif((SELECT count(*) FROM txn_history WHERE isFraud = 1), 0) AS recall_share
FROM generate_series(0, 1000000, 10000) limits(min_amount)
LEFT JOIN (SELECT * FROM txn_history WHERE {_PATTERN}) ON amount > min_amount
GROUP BY min_amount
"""
