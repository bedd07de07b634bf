"""Shortest-path distance to known fraud and temporal reachability from fraudulent transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ledgerloom.functions.measures import is_fraud
from ledgerloom.graph.edges import (
    ENDPOINT_COLUMNS,
    account_edges,
    explode_endpoints,
    filter_transfers,
    drop_self_loops,
)
from ledgerloom.graph.traversal import symmetrize_edges, propagate_min_values
from ledgerloom.plans.scratch import save


def fraud_proximity(txn: DataFrame) -> DataFrame:
    """Return each account's undirected hop count to the nearest suspect (a receiver of a fraudulent transfer).

    Ties are broken by the smallest name. `hops` and `nearest_suspect` are null if no suspect is reachable.
    """
    edges = save(
        account_edges(filter_transfers(txn)).select(*ENDPOINT_COLUMNS, "fraud_count")
    ).rows
    suspects = (
        edges.filter(col("fraud_count") > 0)
        .select(col("nameDest").alias("id"))
        .distinct()
    )
    nearest_suspects = propagate_min_values(
        symmetrize_edges(
            drop_self_loops(edges).select(*ENDPOINT_COLUMNS).toDF("src", "dst")
        ).withColumn("leg", lit(1)),
        seeds=suspects.withColumn(
            "value", struct(lit(0).alias("hops"), col("id").alias("nearest_suspect"))
        ),
        offer=struct(
            (col("value.hops") + col("leg")).alias("hops"), "value.nearest_suspect"
        ),
    )
    accounts = explode_endpoints(edges).select("account").distinct()
    return accounts.join(
        nearest_suspects.select(col("id").alias("account"), "value.*"),
        "account",
        "left",
    )


def money_trail(txn: DataFrame) -> DataFrame:
    """Return accounts reachable from a fraudulent transfer via time-ordered transfers, with the earliest step.

    `direct` marks accounts that received a fraudulent transfer themselves. An earlier arrival never rules out a
    path, so only each account's earliest arrival needs to be propagated.
    """
    temporal_edges = save(
        filter_transfers(txn)
        .filter(col("step").isNotNull())
        .groupBy(col("nameOrig").alias("src"), col("nameDest").alias("dst"), "step")
        .agg(F.max(is_fraud()).alias("fraudulent"))
    ).rows
    fraud_receivers = (
        temporal_edges.filter("fraudulent")
        .groupBy(col("dst").alias("id"))
        .agg(F.min("step").alias("value"))
    )
    earliest_arrivals = propagate_min_values(
        temporal_edges.select(
            "src", "dst", _temporal_edge(col("step"), col("step")).alias("leg")
        ),
        seeds=fraud_receivers,
        offer=when(col("value") <= col("leg.leaves"), col("leg.arrives")),
        join_legs=lambda a, b: when(
            a["arrives"] <= b["leaves"], _temporal_edge(a["leaves"], b["arrives"])
        ),
    )
    return earliest_arrivals.join(
        fraud_receivers.select("id", lit(True).alias("direct")), "id", "left"
    ).select(
        col("id").alias("account"),
        col("value").alias("reached_step"),
        col("direct").isNotNull().alias("direct"),
    )


def _temporal_edge(departure_step: Column, arrival_step: Column) -> Column:
    return struct(departure_step.alias("leaves"), arrival_step.alias("arrives"))
