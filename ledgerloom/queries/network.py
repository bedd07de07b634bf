"""Account graph construction and graph analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.graph import (
    brokers,
    communities,
    components,
    cycles,
    edges,
    pagerank,
    paths,
    similarity,
)
from ledgerloom.jobs.marts import build_account_table, build_edge_table
from ledgerloom.queries.dataset import history, create_dataset_locations, messages
from ledgerloom.queries.intake import HISTORY_AND_MESSAGES_SQL
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.totals import EdgeStream

_EDGES_TEMPLATE = """
SELECT nameOrig, nameDest, count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (isFraud = 1) AS fraud_count
FROM txn_history WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND {condition} GROUP BY ALL
"""


def account_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table, with one directed edge per sender-receiver pair."""
    return build_edge_table(spark, create_dataset_locations(spark, data_dir))


ACCOUNT_EDGES_SQL = _EDGES_TEMPLATE.format(condition="true")


def account_edges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic on top of the history, restarting halfway, and return the updated edge table."""
    job = EdgeStream(spark, create_dataset_locations(spark, data_dir))
    replay(messages(spark, data_dir), job, batches=2)
    return job.result()


ACCOUNT_EDGES_STREAM_SQL = f"""
SELECT nameOrig, nameDest, count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (isFraud = 1) AS fraud_count, min(step) AS first_step, max(step) AS last_step
FROM ({HISTORY_AND_MESSAGES_SQL}) WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL GROUP BY ALL
"""


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's in-degree, out-degree and total amounts sent and received."""
    return build_account_table(spark, create_dataset_locations(spark, data_dir))


ACCOUNT_DEGREES_SQL = f"""
WITH edges AS ({ACCOUNT_EDGES_SQL}),
sent AS (SELECT nameOrig AS account, count(*) AS degree, sum(total_amount) AS amount FROM edges GROUP BY 1),
received AS (SELECT nameDest AS account, count(*) AS degree, sum(total_amount) AS amount FROM edges GROUP BY 1)
SELECT account, coalesce(received.degree, 0) AS in_degree, coalesce(sent.degree, 0) AS out_degree,
       coalesce(received.amount, 0) AS amount_received, coalesce(sent.amount, 0) AS amount_sent
FROM sent FULL JOIN received USING (account)
"""


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three receivers by total amount."""
    return edges.top_counterparties(history(spark, data_dir))


TOP_COUNTERPARTIES_SQL = f"""
SELECT nameOrig AS customerId,
       (row_number() OVER (PARTITION BY nameOrig ORDER BY round(total_amount, 2) DESC, nameDest))::INT AS rank_no,
       nameDest, transaction_count, round(total_amount, 2) AS total_amount
FROM ({_EDGES_TEMPLATE.format(condition="amount IS NOT NULL")}) QUALIFY rank_no <= 3
"""


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directed cycles of three accounts in the transfer graph."""
    return cycles.find_transfer_cycles(history(spark, data_dir))


TRANSFER_CYCLES_SQL = f"""
WITH legs AS ({_EDGES_TEMPLATE.format(condition="type = 'TRANSFER' AND nameOrig <> nameDest")})
SELECT a.nameOrig AS account_a, b.nameOrig AS account_b, c.nameOrig AS account_c,
       a.transaction_count + b.transaction_count + c.transaction_count AS transfer_count,
       list_sum([a.total_amount, b.total_amount, c.total_amount]) AS total_amount,
       a.fraud_count + b.fraud_count + c.fraud_count AS fraud_count
FROM legs a JOIN legs b ON b.nameOrig = a.nameDest JOIN legs c ON c.nameOrig = b.nameDest AND c.nameDest = a.nameOrig
WHERE a.nameOrig < b.nameOrig AND a.nameOrig < c.nameOrig
"""


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose receiver sets have high Jaccard similarity, suggesting automation or common control."""
    return similarity.find_similar_accounts(history(spark, data_dir))


SIMILAR_ACCOUNTS_SQL = f"""
WITH paid AS (
    SELECT nameOrig, nameDest, count(*) OVER (PARTITION BY nameOrig) AS size FROM ({ACCOUNT_EDGES_SQL})
    QUALIFY size >= 5
)
SELECT a.nameOrig AS account_a, b.nameOrig AS account_b, count(*) AS shared_receivers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM paid a JOIN paid b ON a.nameDest = b.nameDest AND a.nameOrig < b.nameOrig
GROUP BY a.nameOrig, b.nameOrig, a.size, b.size HAVING similarity >= 0.6
"""


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the transfer graph to separate isolated groups from the main network."""
    return components.transfer_components(history(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group labelled fraudulent transfers that share accounts into fraud rings."""
    return components.fraud_rings(history(spark, data_dir))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance in transfer hops from the nearest known receiver of fraudulent funds."""
    return paths.fraud_proximity(history(spark, data_dir))


def money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account reachable by fraudulent funds, with the earliest possible arrival hour."""
    return paths.money_trail(history(spark, data_dir))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components of the transfer graph, where funds can return to their sender."""
    return cycles.circular_flow_groups(history(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that transact mostly with each other."""
    return communities.account_communities(history(spark, data_dir))


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the transaction graph."""
    return pagerank.account_pagerank(history(spark, data_dir))


def broker_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score intermediary accounts by betweenness centrality in the transfer graph."""
    return brokers.broker_accounts(history(spark, data_dir))
