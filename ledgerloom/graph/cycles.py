"""Circular transfer detection: three-account cycles and strongly connected components of any size."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    struct,
    when,
    xxhash64,
)

from ledgerloom.graph.edges import (
    EDGE_TOTAL_COLUMNS,
    ENDPOINT_COLUMNS,
    account_degrees,
    account_edges,
    filter_transfers,
    drop_self_loops,
)
from ledgerloom.graph.traversal import (
    Network,
    mirror_id,
    label_groups,
    propagate_min_values,
    join_endpoint_values,
    add_mirrored_edges,
)
from ledgerloom.plans.scratch import MaterializedTable, save


def find_transfer_cycles(txn: DataFrame) -> DataFrame:
    """Return each directed three-account cycle once, starting at its smallest name, with totals over its edges.

    Cycles are enumerated only from their lowest-degree account. This avoids joining every sender of a hub to
    every receiver: no account has more than sqrt(2 * edges) neighbours of higher degree.
    """
    edges = save(
        account_edges(drop_self_loops(filter_transfers(txn))).select(
            *ENDPOINT_COLUMNS, struct(*EDGE_TOTAL_COLUMNS).alias("leg")
        )
    )
    transit_accounts = account_degrees(
        edges.rows.select(*ENDPOINT_COLUMNS, "leg.*")
    ).filter(least("in_degree", "out_degree") > 0)
    degrees = transit_accounts.select(
        "account", (col("in_degree") + col("out_degree")).alias("degree")
    )
    is_ascending = struct("nameOrig_value", "nameOrig") < struct(
        "nameDest_value", "nameDest"
    )
    oriented_edges = save(
        join_endpoint_values(edges, ENDPOINT_COLUMNS, degrees).select(
            *ENDPOINT_COLUMNS, "leg", is_ascending.alias("upward")
        )
    ).rows

    def alias_edge_columns(df: DataFrame, *names: str) -> DataFrame:
        return df.select(*ENDPOINT_COLUMNS, "leg").toDF(*names)

    two_hop_paths = alias_edge_columns(
        oriented_edges.filter("upward"), "x", "y", "xy"
    ).join(alias_edge_columns(oriented_edges.filter("NOT upward"), "z", "x", "zx"), "x")
    # Both sides come directly from a shuffle, so AQE splits skewed join keys without a separate detection pass.
    cycles = two_hop_paths.join(
        alias_edge_columns(oriented_edges, "y", "z", "yz"), ["y", "z"]
    )
    canonical_rotation = least(
        array("x", "y", "z"), array("y", "z", "x"), array("z", "x", "y")
    )

    def sum_over_edges(measure: str) -> Column:
        values = [col(edge)[measure] for edge in ("xy", "yz", "zx")]
        return when(
            coalesce(*values).isNotNull(),
            sum(coalesce(value, lit(0)) for value in values),
        )

    return cycles.select(
        *[
            canonical_rotation[i].alias(name)
            for i, name in enumerate(("account_a", "account_b", "account_c"))
        ],
        sum_over_edges("transaction_count").alias("transfer_count"),
        sum_over_edges("total_amount").alias("total_amount"),
        sum_over_edges("fraud_count").alias("fraud_count"),
    )


def circular_flow_groups(txn: DataFrame) -> DataFrame:
    """Return the strongly connected components of the transfer graph that have at least two accounts.

    Each iteration prunes accounts that only send or only receive, then computes the minimum upstream and
    downstream id of every other account. If the two match, the account belongs to that id's component. Among the
    rest, only edges whose endpoints share both ids can lie within a component, so only those are carried forward.
    High-activity accounts get the lowest ids, so the first iteration usually removes the giant component. Ids are
    otherwise in random order, which keeps the number of iterations logarithmic.
    """
    activity_desc = -floor(log1p(least("sent", "received")))
    network = Network.of(
        account_edges(drop_self_loops(filter_transfers(txn))),
        [activity_desc, xxhash64("account")],
    )
    is_resolved = col("upstream") == col("downstream")
    edges = _prune_sources_and_sinks(network.links.select("src", "dst"))
    assignments = []
    while edges.count or not assignments:
        min_ids = save(_min_reachable_ids(edges.rows)).rows
        assignments.append(
            min_ids.filter(is_resolved).select("id", col("upstream").alias("group"))
        )
        unresolved = min_ids.filter(~is_resolved).select(
            "id", struct("upstream", "downstream")
        )
        candidate_edges = join_endpoint_values(
            edges, ("src", "dst"), unresolved
        ).filter(col("src_value") == col("dst_value"))
        edges = _prune_sources_and_sinks(candidate_edges.select("src", "dst"))
    members = network.named(reduce(DataFrame.union, assignments))
    return label_groups(members, "flow_group", "group_size").filter(
        col("group_size") > 1
    )


def _prune_sources_and_sinks(edges: DataFrame) -> MaterializedTable:
    """Keep only the edges between accounts that both send and receive."""
    materialized = save(edges)
    transit_accounts = (
        materialized.rows.select(posexplode(array("src", "dst")).alias("end", "id"))
        .groupBy("id")
        .agg((F.min("end") < F.max("end")).alias("passes"))
        .filter("passes")
    )
    pruned = save(
        join_endpoint_values(materialized, ("src", "dst"), transit_accounts).select(
            "src", "dst"
        )
    )
    materialized.discard()
    return pruned


def _min_reachable_ids(edges: DataFrame) -> DataFrame:
    """Return the minimum `upstream` and `downstream` id for each account, including its own id."""
    accounts = edges.select(explode(array("src", "dst")).alias("value")).distinct()
    seeds = accounts.select(
        explode(array("value", mirror_id("value"))).alias("id"), "value"
    )
    min_ids = propagate_min_values(
        add_mirrored_edges(edges).withColumn("leg", lit(1)), seeds, offer=col("value")
    )
    return min_ids.groupBy(greatest("id", mirror_id("id")).alias("id")).agg(
        F.min(when(col("id") >= 0, col("value"))).alias("upstream"),
        F.min(when(col("id") < 0, col("value"))).alias("downstream"),
    )
