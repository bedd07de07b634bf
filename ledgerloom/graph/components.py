"""Weakly connected components of the transfer graph."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, first, lit, xxhash64

from ledgerloom.functions.measures import is_fraud, sum_columns
from ledgerloom.graph.edges import ENDPOINT_COLUMNS, filter_transfers
from ledgerloom.graph.pieces import collapse_into_stars
from ledgerloom.graph.traversal import label_groups
from ledgerloom.plans.scratch import MaterializedTable, save
from ledgerloom.plans.skew import salted_join

EDGES_PER_CHUNK = 1_000_000


def transfer_components(txn: DataFrame) -> DataFrame:
    """Label each account in the transfer graph with its component's smallest account name and size."""
    return label_groups(
        connected_components(filter_transfers(txn).select(*ENDPOINT_COLUMNS)),
        "component",
        "component_size",
    )


def fraud_rings(txn: DataFrame) -> DataFrame:
    """Return one row per connected component of fraud-labelled transfers, with its size, amount and step range."""
    fraud_df = save(
        filter_transfers(txn)
        .filter(is_fraud())
        .select(*ENDPOINT_COLUMNS, "amount", "step")
    ).rows
    receiver_totals_df = fraud_df.groupBy(col("nameDest").alias("account")).agg(
        count("*").alias("transfer_count"),
        F.sum("amount").alias("total_amount"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    return (
        connected_components(fraud_df.select(*ENDPOINT_COLUMNS))
        .join(receiver_totals_df, "account", "left")
        .groupBy("group")
        .agg(
            F.min("account").alias("ring"),
            count("*").alias("account_count"),
            count("transfer_count").alias("receiver_count"),
            *sum_columns("transfer_count", "total_amount"),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
        .drop("group")
    )


def connected_components(
    edges_df: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `account` in a two-column edge list to its component (`group`), identified by one of its members.

    The graph is contracted level by level. Each task contracts its edges into stars, `chunk_links` edges at a time.
    An account in several stars is assigned to one of them and adds edges between their centres; those cross edges
    form the next, smaller graph. Centres are chosen at random, so the number of levels is logarithmic even for a
    long chain. A hub has one row per chunk rather than one per edge, so it does not create a hot key.
    """
    edges_df = edges_df.toDF("left", "right")
    id_type = edges_df.schema["left"].dataType.simpleString()
    levels: list[MaterializedTable] = []
    while not levels or levels[-1].metrics["ties"]:
        hash_rank = partial(xxhash64, lit(len(levels)))
        stars_df = edges_df.select(
            "left",
            "right",
            hash_rank("left").alias("left_draw"),
            hash_rank("right").alias("right_draw"),
        )
        stars_df = stars_df.mapInArrow(
            partial(collapse_into_stars, chunk_links),
            f"account {id_type}, centre {id_type}",
        )
        chosen_centre = first("centre").over(
            Window.partitionBy("account").orderBy(hash_rank("centre"), "centre")
        )
        is_cross_edge = col("centre") != col("group")
        levels.append(
            save(
                stars_df.withColumn("group", chosen_centre).distinct(),
                ties=count_if(is_cross_edge),
            )
        )
        cross_edges_df = (
            levels[-1]
            .rows.filter(is_cross_edge)
            .select(col("centre").alias("left"), col("group").alias("right"))
        )
        edges_df = cross_edges_df.hint("rebalance", "right").sortWithinPartitions(
            "right"
        )

    components_df = levels.pop().rows.select("account", "group")
    for level in reversed(levels):
        members_df = level.rows.filter(col("centre") == col("group")).select(
            "account", "centre"
        )
        joined_df = salted_join(
            members_df,
            components_df.withColumnRenamed("account", "centre"),
            ["centre"],
            "left",
            level.count,
        )
        components_df = joined_df.select(
            "account", coalesce("group", "centre").alias("group")
        )
    return components_df
