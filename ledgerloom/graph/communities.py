"""Community detection: groups of accounts that transfer mostly among themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ledgerloom.graph.edges import account_edges, filter_transfers, drop_self_loops
from ledgerloom.graph.traversal import (
    Network,
    symmetrize_edges,
    laid_out,
    iterate_with_checkpoints,
)
from ledgerloom.plans.skew import HotKeys


def account_communities(txn: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each account's `community` and `community_size`, using synchronous label propagation.

    Each account starts with its own name as its label and repeatedly adopts the most frequent label among itself
    and its neighbours. Ties are broken by the smallest name, which makes the result deterministic.
    """
    network = Network.of(account_edges(drop_self_loops(filter_transfers(txn))))
    initial_labels_df = network.accounts.rows.select("id", col("id").alias("label"))

    with laid_out(symmetrize_edges(network.links).union(initial_labels_df)) as edges:

        def propagate_labels(labels_df: DataFrame) -> DataFrame:
            label_counts_df = edges.follow(labels_df).groupBy("dst", "label").count()
            most_frequent_label = F.min(struct(-col("count"), "label"))["label"]
            return label_counts_df.groupBy(col("dst").alias("id")).agg(
                most_frequent_label.alias("label")
            )

        labels_df = iterate_with_checkpoints(
            propagate_labels, initial_labels_df, iterations
        )

    sizes_df = labels_df.groupBy("label").agg(count("*").alias("community_size"))
    communities_df = network.named(
        sizes_df.withColumn("id", col("label"))
    ).withColumnRenamed("account", "community")
    hot_keys = HotKeys.find(labels_df, ["label"], network.accounts.count)
    return hot_keys.join(network.named(labels_df), communities_df).select(
        "account", "community", "community_size"
    )
