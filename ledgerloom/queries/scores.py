"""Risk and customer lifetime value (CLV) scores."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import scoring
from ledgerloom.operators import lifetime_value, risk
from ledgerloom.queries.dataset import history, create_dataset_locations, messages
from ledgerloom.queries.intake import HISTORY_AND_MESSAGES_SQL
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.totals import RiskStream

_RISK_TEMPLATE = """
WITH txn AS ({txn}), times AS ({times}),
factors AS (
    SELECT as_of_step, nameOrig AS customerId,
           count(*) AS transaction_frequency,
           avg(amount) FILTER (type = 'TRANSFER') AS average_transfer_amount,
           count(*) FILTER (type = 'CASH_OUT') / count(*) AS cash_out_proportion,
           count(DISTINCT nameDest) AS unique_destination_count
    FROM txn JOIN times ON step BETWEEN as_of_step - 167 AND as_of_step
    GROUP BY ALL
), relative AS (
    SELECT *,
           transaction_frequency / max(transaction_frequency) OVER period AS frequency_score,
           CASE WHEN max(average_transfer_amount) OVER period > 0
                THEN coalesce(average_transfer_amount, 0) / max(average_transfer_amount) OVER period
                ELSE 0 END AS transfer_amount_score,
           coalesce(cash_out_proportion / nullif(max(cash_out_proportion) OVER period, 0), 0) AS cash_out_score,
           coalesce(unique_destination_count / nullif(max(unique_destination_count) OVER period, 0), 0)
               AS destination_score
    FROM factors WINDOW period AS (PARTITION BY as_of_step)
)
SELECT *,
       greatest(frequency_score / 4 + transfer_amount_score / 4 + cash_out_score / 4 + destination_score / 4, 0)
           AS risk_score,
       CASE WHEN risk_score < 0.25 THEN 'Low' WHEN risk_score <= 0.60 THEN 'Medium' ELSE 'High' END AS risk_tier
FROM relative
"""
_VALUE_TEMPLATE = """
WITH metrics AS (
    SELECT nameOrig AS customerId, sum(amount) AS total_transaction_amount, count(*) AS transaction_count,
           count(DISTINCT type) AS distinct_transaction_types, max(step) AS last_active_step
    FROM ({txn}) GROUP BY ALL
), components AS (
    SELECT *,
           CASE WHEN max(total_transaction_amount) OVER () > 0
                THEN total_transaction_amount / max(total_transaction_amount) OVER ()
                ELSE 0 END AS transaction_volume_score,
           transaction_count / max(transaction_count) OVER () AS transaction_frequency_score,
           distinct_transaction_types / 5 AS product_diversity_score,
           max(last_active_step) OVER () - last_active_step AS gap
    FROM metrics
)
SELECT *,
       CASE WHEN gap > 48 THEN 0 ELSE 1 / (gap + 1) END AS recency_score,
       transaction_volume_score * 0.30 + transaction_frequency_score * 0.25 + product_diversity_score * 0.25
           + recency_score * 0.20 AS clv_score,
       CASE WHEN clv_score > 0.70 THEN 'High Value' WHEN clv_score >= 0.40 THEN 'Growth Potential'
            ELSE 'At Risk' END AS clv_tier
FROM components
"""
_HISTORY = "SELECT * FROM txn_history"
_LATEST = "SELECT max(step) AS as_of_step FROM txn"
_DAILY = "SELECT unnest(generate_series(max(step), min(step), -24))::INTEGER AS as_of_step FROM txn"
_TWO_WEEKS = "SELECT unnest([max(step), max(step) - 168]) AS as_of_step FROM txn"


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk job to assign a score and tier to every account active in the last seven days."""
    return scoring.score_risk(spark, create_dataset_locations(spark, data_dir))


RISK_SCORES_SQL = f"""
SELECT customerId, risk_score, risk_tier FROM ({_RISK_TEMPLATE.format(txn=_HISTORY, times=_LATEST)})
"""


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's four risk factors, both raw and normalized by the maximum across accounts."""
    return risk.risk_factors(history(spark, data_dir))


RISK_FACTORS_SQL = f"""
SELECT * EXCLUDE (as_of_step, risk_score, risk_tier) FROM ({_RISK_TEMPLATE.format(txn=_HISTORY, times=_LATEST)})
"""


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by risk score."""
    return risk.top_risk(risk.risk_scores(history(spark, data_dir)))


TOP_RISK_SQL = f"""
SELECT (row_number() OVER (ORDER BY risk_score DESC, customerId NULLS FIRST))::INTEGER AS rank_no, *
FROM ({RISK_SCORES_SQL}) QUALIFY rank_no <= 10
"""


def risk_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every account's risk score as of each day in the history."""
    return scoring.backfill_risk(spark, create_dataset_locations(spark, data_dir))


RISK_SCORE_BACKFILL_SQL = f"""
SELECT as_of_step, customerId, risk_score, risk_tier FROM ({_RISK_TEMPLATE.format(txn=_HISTORY, times=_DAILY)})
"""


def risk_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by risk tier transition from the previous week to the latest."""
    return risk.risk_tier_migration(history(spark, data_dir))


RISK_TIER_MIGRATION_SQL = f"""
WITH scores AS ({_RISK_TEMPLATE.format(txn=_HISTORY, times=_TWO_WEEKS)}),
earlier AS (SELECT * FROM scores WHERE as_of_step < (SELECT max(step) FROM txn_history)),
later AS (SELECT * FROM scores WHERE as_of_step = (SELECT max(step) FROM txn_history))
SELECT coalesce(earlier.risk_tier, 'Unscored') AS from_tier, coalesce(later.risk_tier, 'Unscored') AS to_tier,
       count(*) AS account_count
FROM earlier FULL JOIN later ON earlier.customerId IS NOT DISTINCT FROM later.customerId
GROUP BY ALL
"""


def risk_tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each account's consecutive days in the same risk tier into intervals, for a compact audit trail."""
    return risk.risk_tier_spells(risk.risk_score_history(history(spark, data_dir)))


RISK_TIER_SPELLS_SQL = f"""
WITH days AS (
    SELECT *, lag((risk_tier, as_of_step + 24)) OVER account IS DISTINCT FROM (risk_tier, as_of_step) AS begins
    FROM ({RISK_SCORE_BACKFILL_SQL}) WINDOW account AS (PARTITION BY customerId ORDER BY as_of_step)
), numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customerId ORDER BY as_of_step) AS spell FROM days)
SELECT customerId, risk_tier, min(as_of_step) AS first_step, max(as_of_step) AS last_step,
       max(risk_score) AS peak_score
FROM numbered GROUP BY customerId, risk_tier, spell
"""


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the previous week's risk tiers against the senders of labelled fraud in the latest week."""
    return risk.risk_score_backtest(history(spark, data_dir))


RISK_SCORE_BACKTEST_SQL = f"""
WITH tiers AS ({_RISK_TEMPLATE.format(txn=_HISTORY, times="SELECT max(step) - 168 AS as_of_step FROM txn")}),
aged AS (SELECT *, (SELECT max(step) FROM txn_history) - step AS age FROM txn_history),
outcomes AS (SELECT nameOrig, bool_or(age < 168 AND isFraud = 1) AS fraud FROM aged WHERE age < 336 GROUP BY ALL)
SELECT coalesce(risk_tier, 'Unscored') AS risk_tier, count(*) AS account_count,
       count(*) FILTER (fraud) AS fraud_account_count, fraud_account_count / account_count * 100 AS fraud_percent,
       fraud_percent / (SELECT nullif(count(*) FILTER (fraud), 0) / count(*) * 100 FROM outcomes) AS lift
FROM outcomes LEFT JOIN tiers ON nameOrig IS NOT DISTINCT FROM customerId GROUP BY 1
"""


def risk_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic on top of the history, restarting halfway, and return the updated risk scores."""
    job = RiskStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job, batches=2)
    return job.result()


RISK_SCORES_STREAM_SQL = f"""
SELECT customerId, risk_score, risk_tier
FROM ({_RISK_TEMPLATE.format(txn=HISTORY_AND_MESSAGES_SQL, times=_LATEST)})
"""


def clv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CLV job and read the scores back from the catalog table."""
    return scoring.score_lifetime_value(
        spark, create_dataset_locations(spark, data_dir)
    )


CLV_SCORES_SQL = f"""
SELECT customerId, transaction_volume_score, transaction_frequency_score, product_diversity_score, recency_score,
       clv_score, clv_tier
FROM ({_VALUE_TEMPLATE.format(txn=_HISTORY)})
"""


def top_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by CLV score."""
    return lifetime_value.top_clv(lifetime_value.clv_scores(history(spark, data_dir)))


TOP_CLV_SQL = f"""
SELECT (row_number() OVER (ORDER BY clv_score DESC NULLS LAST, customerId NULLS FIRST))::INTEGER AS rank_no, *
FROM ({CLV_SCORES_SQL}) QUALIFY rank_no <= 10
"""


def clv_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLV rank, percentile and decile, since a single large outlier skews the fixed tiers."""
    return lifetime_value.clv_percentile_ranks(
        lifetime_value.clv_scores(history(spark, data_dir))
    )


CLV_PERCENTILE_RANKS_SQL = f"""
WITH scored AS (SELECT customerId, round(clv_score, 9) AS clv_score FROM ({CLV_SCORES_SQL}))
SELECT *, rank() OVER (ORDER BY clv_score DESC) AS clv_rank,
       cume_dist() OVER (ORDER BY clv_score) * 100 AS percentile,
       (10 * (rank() OVER (ORDER BY clv_score DESC) - 1) // count(*) OVER () + 1)::INTEGER AS decile
FROM scored WHERE clv_score IS NOT NULL
"""


def clv_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh CLV scores incrementally by merging topic messages into the stored per-account totals."""
    return scoring.refresh_lifetime_value(
        spark, create_dataset_locations(spark, data_dir), messages(spark, data_dir)
    )


CLV_INCREMENTAL_REFRESH_SQL = f"""
SELECT customerId, total_transaction_amount, transaction_count, distinct_transaction_types, last_active_step,
       clv_score, clv_tier
FROM ({_VALUE_TEMPLATE.format(txn=HISTORY_AND_MESSAGES_SQL)})
"""
