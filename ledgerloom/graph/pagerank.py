"""PageRank centrality of accounts in the transaction graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from ledgerloom.graph.edges import account_edges
from ledgerloom.graph.traversal import Network, laid_out, iterate_with_checkpoints

# Virtual vertex that holds the combined rank of all dangling accounts (those with no outgoing edges).
DANGLING_POOL_ID = -1


def account_pagerank(
    txn: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over all transactions, with edges weighted by transaction count. Ranks sum to 1.

    Dangling accounts distribute their rank uniformly. Their combined rank is itself a weighted sum of the
    previous ranks, so it is tracked as a virtual vertex, which avoids a global aggregation in each iteration.
    """
    network = Network.of(account_edges(txn))
    accounts = network.accounts.rows
    account_count = max(network.accounts.count, 1)
    dangling_count = accounts.filter(col("sent") == 0).count()
    uniform_rank = when(
        col("id") == DANGLING_POOL_ID, dangling_count / account_count
    ).otherwise(1 / account_count)
    initial_ranks = accounts.select("id").union(
        txn.sparkSession.range(DANGLING_POOL_ID, DANGLING_POOL_ID + 1, numPartitions=1)
    )
    initial_ranks = initial_ranks.withColumn("pagerank", uniform_rank)

    receivers = when(
        col("dst_sent") == 0, array("dst", lit(DANGLING_POOL_ID))
    ).otherwise(array("dst"))
    transition_weights = (
        network.links.withColumn("dst", explode(receivers))
        .groupBy("src", "dst")
        .agg((F.sum("transaction_count") / F.max("src_sent")).alias("share"))
        .union(initial_ranks.select(lit(DANGLING_POOL_ID), "id", "pagerank"))
    )
    with laid_out(transition_weights) as edges:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            contributions = (
                edges.follow(ranks)
                .groupBy("dst")
                .agg(F.sum(col("pagerank") * col("share")))
            )
            rank = (1 - damping) * uniform_rank + damping * col("passed")
            return contributions.toDF("id", "passed").select(
                "id", rank.alias("pagerank")
            )

        return network.named(
            iterate_with_checkpoints(update_ranks, initial_ranks, iterations)
        )
