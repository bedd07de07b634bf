"""Edge and vertex tables for the account graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
    when,
)

from ledgerloom.functions.measures import fraud_aggregates, all_not_null, sum_columns
from ledgerloom.schema import TRANSFER

ENDPOINT_COLUMNS = ("nameOrig", "nameDest")
EDGE_TOTAL_COLUMNS = ("transaction_count", "total_amount", "fraud_count")


def filter_transfers(txn: DataFrame) -> DataFrame:
    """Return transfers with a non-null sender and receiver."""
    return txn.filter((col("type") == TRANSFER) & all_not_null(*ENDPOINT_COLUMNS))


def drop_self_loops(df: DataFrame) -> DataFrame:
    return df.filter(col("nameOrig") != col("nameDest"))


def edges_with_step_range(txn: DataFrame) -> DataFrame:
    """Return `account_edges` with the first and last step of each edge."""
    step_range = [F.min("step").alias("first_step"), F.max("step").alias("last_step")]
    return (
        txn.filter(all_not_null(*ENDPOINT_COLUMNS))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(*fraud_aggregates("transaction_count"), *step_range)
    )


def merge_edges(edges: DataFrame) -> DataFrame:
    """Merge `edges_with_step_range` results computed from disjoint sets of transactions."""
    step_range = [
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
    ]
    return edges.groupBy(*ENDPOINT_COLUMNS).agg(
        *sum_columns(*EDGE_TOTAL_COLUMNS), *step_range
    )


def account_edges(txn: DataFrame) -> DataFrame:
    """Return one directed edge per sender-receiver pair, including self-loops, with count, amount and fraud totals."""
    return edges_with_step_range(txn).select(*ENDPOINT_COLUMNS, *EDGE_TOTAL_COLUMNS)


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint `account`, with `outgoing` true for the sender."""
    endpoints = edges.select(
        "*", posexplode(array(*ENDPOINT_COLUMNS)).alias("end", "account")
    )
    return endpoints.withColumn("outgoing", col("end") == 0).drop("end")


def account_degrees(edges: DataFrame) -> DataFrame:
    """Return each account's in-degree, out-degree and total amounts received and sent."""
    is_outgoing = col("outgoing")
    amount = coalesce("total_amount", lit(0.0))
    return (
        explode_endpoints(edges)
        .groupBy("account")
        .agg(
            count_if(~is_outgoing).alias("in_degree"),
            count_if(is_outgoing).alias("out_degree"),
            F.sum(when(is_outgoing, 0.0).otherwise(amount)).alias("amount_received"),
            F.sum(when(is_outgoing, amount).otherwise(0.0)).alias("amount_sent"),
        )
    )


def top_counterparties(txn: DataFrame, k: int = 3) -> DataFrame:
    """Return each account's top `k` receivers by total amount sent.

    Spark applies the rank limit before the window's shuffle, so a hub contributes `k` rows per task.
    """
    rank_window = Window.partitionBy("nameOrig").orderBy(
        desc("total_amount"), "nameDest"
    )
    return (
        account_edges(txn.filter(col("amount").isNotNull()))
        .withColumn("total_amount", F.round("total_amount", 2))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= k)
        .select(
            col("nameOrig").alias("customerId"),
            "rank_no",
            "nameDest",
            "transaction_count",
            "total_amount",
        )
    )
