"""Betweenness centrality for finding intermediary accounts in the transfer graph."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerloom.graph import bundles
from ledgerloom.graph.components import connected_components
from ledgerloom.graph.edges import account_edges, filter_transfers, drop_self_loops
from ledgerloom.graph.traversal import (
    PartitionedEdges,
    Network,
    laid_out,
    mirror_id,
    join_endpoint_values,
    add_mirrored_edges,
)
from ledgerloom.plans.scratch import MaterializedTable, save
from ledgerloom.plans.skew import (
    SALT_COLUMN,
    HotKeys,
    fits_broadcast,
    get_rows_per_salt,
    lookup_join,
)
from ledgerloom.rules import BrokerPolicy

# When at most this fraction of accounts is in the frontier, a hop first determines which accounts receive messages.
QUIET_SHARE = 0.25


def broker_accounts(txn: DataFrame, policy: BrokerPolicy = BrokerPolicy()) -> DataFrame:
    """Return every account on a shortest transfer path between other accounts, with its `betweenness`.

    The set of accounts is exact: each has `bridged_pairs`, sender-receiver pairs with no direct edge.

    Betweenness is the number of ordered pairs of other accounts whose shortest path passes through the account,
    with each pair split across tied paths. Breadth-first searches run from all accounts at once, as in all-distances
    sketches (Cohen, 2015), followed by the backward pass of Brandes's algorithm. When more than `policy.sketch_size`
    searches reach an account, only those with the lowest random ranks continue, weighted to represent the rest.
    Below that size the score is exact. Above it, it is estimated from both directions; the estimate ranks accounts
    well but is biased low.

    Path length is unbounded, at a cost of one pass per edge of the longest path. Only isolated cycles skip the
    search, because their scores follow exactly from their size.
    """
    network = Network.of(account_edges(drop_self_loops(filter_transfers(txn))))
    edges = save(network.links.select("src", "dst"))
    bidirectional_df = add_mirrored_edges(edges.rows)
    degrees_df = _compute_degrees(edges.rows)
    cycles_df = _isolated_cycle_betweenness(edges.rows, degrees_df)
    remaining_df = network.accounts.rows.join(cycles_df, "id", "anti")
    vertices_df = remaining_df.select(
        "account", posexplode(array("id", mirror_id("id"))).alias("side", "id")
    )
    sources = save(
        vertices_df.select(
            "id", shiftrightunsigned(xxhash64("account", "side"), 1).alias("draw")
        )
    )
    hot_keys = HotKeys.find(
        bidirectional_df.select(col("dst").alias("id")), ["id"], edges.count
    )
    with laid_out(bidirectional_df) as partitioned_edges:
        levels = _shortest_path_levels(
            partitioned_edges, hot_keys, sources, policy.sketch_size
        )
        estimates_df = _accumulate_betweenness(
            partitioned_edges, hot_keys, levels
        ).unionByName(cycles_df)
    brokers_df = network.named(
        _count_bridged_pairs(edges, degrees_df).join(estimates_df, "id", "left")
    )
    betweenness = when(col("betweenness") > 0, col("betweenness")).otherwise(
        col("bridged_pairs")
    )
    return brokers_df.select(
        "account", betweenness.alias("betweenness"), "bridged_pairs"
    )


def _compute_degrees(edges_df: DataFrame) -> DataFrame:
    """Compute the total `degree` and the in-degree (`senders`) of each `id`."""
    endpoints_df = edges_df.select(
        posexplode(array("src", "dst")).alias("receives", "id")
    )
    return save(
        endpoints_df.groupBy("id").agg(
            count("*").alias("degree"), F.sum("receives").alias("senders")
        )
    ).rows


def _isolated_cycle_betweenness(
    edges_df: DataFrame, degrees_df: DataFrame
) -> DataFrame:
    """Compute `betweenness` per `id` for components in which every account has in-degree and out-degree 1.

    In such a cycle, exactly one of the two paths between any two other accounts passes through a given account.
    """
    members_df = save(
        connected_components(edges_df).toDF("id", "group").join(degrees_df, "id")
    ).rows
    is_cycle = every((col("degree") == 2) & (col("senders") == 1)).alias("is_ring")
    pair_count = ((count("*") - 1) / 2 * (count("*") - 2)).alias("betweenness")
    cycles = save(
        members_df.groupBy("group").agg(is_cycle, pair_count).filter("is_ring")
    )
    return lookup_join(members_df, cycles, ["group"]).select("id", "betweenness")


def _count_bridged_pairs(edges: MaterializedTable, degrees_df: DataFrame) -> DataFrame:
    """Count each account's sender-receiver pairs, excluding same-account pairs and pairs with a direct edge."""
    edge_degrees_df = join_endpoint_values(
        edges, ("src", "dst"), degrees_df.select("id", "degree")
    )
    src_is_lower = struct("src_value", "src") < struct("dst_value", "dst")
    low, high = (
        when(src_is_lower, col(u)).otherwise(col(v))
        for u, v in (("src", "dst"), ("dst", "src"))
    )
    direction_counts = (
        count_if(src_is_lower).alias("up"),
        count_if(~src_is_lower).alias("down"),
    )
    oriented_df = save(
        edge_degrees_df.groupBy(low.alias("low"), high.alias("high")).agg(
            *direction_counts
        )
    ).rows

    # Enumerate each triangle from its lowest-degree vertex `a` to avoid generating all neighbour pairs of a hub.
    wedges_df = oriented_df.toDF("a", "b", "ab", "ba").join(
        oriented_df.toDF("a", "c", "ac", "ca"), "a"
    )
    triangles_df = wedges_df.join(oriented_df.toDF("b", "c", "bc", "cb"), ["b", "c"])
    bypassed = [
        struct(
            col(m).alias("id"),
            expr(f"{x}{m} * {m}{y} * {x}{y} + {y}{m} * {m}{x} * {y}{x}").alias("pairs"),
        )
        for m, x, y in ("abc", "bca", "cab")
    ]
    mutual_df = oriented_df.filter(col("up") == col("down")).select(
        explode(array("low", "high")), lit(1)
    )
    excluded_df = (
        triangles_df.select(inline(array(*bypassed)))
        .union(mutual_df)
        .select("id", -col("pairs"))
    )
    return (
        degrees_df.select(
            "id", (col("senders") * (col("degree") - col("senders"))).alias("pairs")
        )
        .union(excluded_df)
        .groupBy("id")
        .agg(F.sum("pairs").alias("bridged_pairs"))
        .filter(col("bridged_pairs") > 0)
    )


def _shortest_path_levels(
    edges: PartitionedEdges, hot_keys: HotKeys, sources: MaterializedTable, size: int
) -> list[MaterializedTable]:
    """Run the forward pass, returning one table per hop (from 1) of the searches newly added to each `id`'s sketch.

    An account's sketch holds only its lowest ranks. Any other rank is rejected again if it reappears, so a hop never
    needs to read the arrivals of earlier hops. The many late hops of a large graph touch few accounts, so the state
    of the others stays in the last full snapshot (`snapshot_df`).
    """
    merge = partial(bundles.lowest_draws, size)
    finish = partial(bundles.as_arrivals, size)
    levels = []
    state_df = sources.rows.mapInArrow(
        partial(map, bundles.as_origins), bundles.ARRIVALS_SCHEMA
    )
    snapshot_df = None
    frontier_size = sources.count
    is_large = sources.count > get_rows_per_salt(state_df.sparkSession)
    while True:
        messages_df = _propagate_searches(
            edges, state_df.filter(_has_arrivals()), "draws", "routes"
        )
        saved_messages = (
            save(messages_df)
            if is_large and frontier_size <= QUIET_SHARE * sources.count
            else None
        )
        messages_df = saved_messages.rows if saved_messages else messages_df
        if saved_messages and fits_broadcast(saved_messages):
            if snapshot_df is None:
                snapshot_df = state_df
                state_df = state_df.limit(0)
            state_df = state_df.unionByName(
                snapshot_df.join(broadcast(messages_df.select("id")), "id", "semi")
            )
        elif snapshot_df is not None:
            snapshot_df, state_df = None, state_df.unionByName(snapshot_df)
        sketches_df = state_df.select("id", col("held").alias("draws"))
        arrivals_df = _merge_messages(
            sketches_df,
            messages_df,
            frontier_size,
            hot_keys,
            merge,
            finish,
            bundles.ARRIVALS_SCHEMA,
        )
        level = save(arrivals_df, reached=count_if(_has_arrivals()))
        if saved_messages:
            saved_messages.discard()
        if not (frontier_size := level.metrics["reached"]):
            level.discard()
            return levels
        levels.append(level)
        state_df = level.rows


def _accumulate_betweenness(
    edges: PartitionedEdges, hot_keys: HotKeys, levels: list[MaterializedTable]
) -> DataFrame:
    """Run the backward pass from the deepest level, summing the shortest-path dependencies of each `id`.

    Each path is found from both endpoints, and each contribution is scaled linearly by distance (Geisberger, Sanders
    and Schultes, 2008): distant sources are numerous, so the sample represents them well. An account adjacent to a
    sampled source with a wide reach could still be greatly overestimated, so for each account the search most
    inflated by its weights is counted unweighted.
    """
    dependency_dfs = [
        edges.rows.sparkSession.createDataFrame([], bundles.DEPENDENCIES_SCHEMA).limit(
            0
        )
    ]
    num_senders = 0
    for hops, level in reversed(list(enumerate(levels, 1))):
        # Traversing an edge backward is equivalent to traversing its mirrored edge forward.
        arrivals_df = level.rows.filter(_has_arrivals()).select(
            mirror_id("id").alias("id"), "draws", "routes", "weights"
        )
        messages_df = _propagate_searches(
            edges, dependency_dfs[-1], "draws", "weighted", "plain"
        )
        finish = partial(bundles.as_dependencies, hops)
        dependency_dfs.append(
            save(
                _merge_messages(
                    arrivals_df,
                    messages_df,
                    num_senders,
                    hot_keys,
                    bundles.own_draws,
                    finish,
                    bundles.DEPENDENCIES_SCHEMA,
                )
            ).rows
        )
        num_senders = level.metrics["reached"]
        level.discard()
    return (
        reduce(DataFrame.unionByName, dependency_dfs)
        .groupBy("id")
        .agg((F.sum("total") - F.max("inflation")).alias("one_way"))
        .groupBy(greatest("id", mirror_id("id")).alias("id"))
        .agg(F.sum("one_way").alias("betweenness"))
    )


def _has_arrivals() -> Column:
    return length("draws") > 0


def _propagate_searches(
    edges: PartitionedEdges, searches_df: DataFrame, *columns: str
) -> DataFrame:
    """Send each bundle along its account's edges. Use a sort-merge join: stored size is a poor broadcast estimate."""
    return edges.follow(searches_df.hint("merge")).select(
        col("dst").alias("id"), *columns
    )


def _merge_messages(
    state_df: DataFrame,
    messages_df: DataFrame,
    num_senders: int,
    hot_keys: HotKeys,
    merge: Callable,
    finish: Callable,
    schema: str,
) -> DataFrame:
    """Merge each account's state with its incoming messages. With many senders, pre-aggregate hot keys per salt."""

    def merge_by_keys(
        df: DataFrame, keys: list[str], pack: Callable, columns: StructType | str
    ) -> DataFrame:
        sorted_df = (
            df.repartition(*keys)
            .drop(SALT_COLUMN)
            .sortWithinPartitions("id", isnull("routes"))
        )
        return sorted_df.mapInArrow(
            partial(bundles.merge_bundles, merge, pack), columns
        )

    df = state_df.unionByName(messages_df, allowMissingColumns=True)
    if hot_keys.lanes and num_senders > get_rows_per_salt(state_df.sparkSession):
        is_hot_key = hot_keys.lane_count() > 1
        salted_df = (
            hot_keys.replicate(state_df)
            .unionByName(hot_keys.scatter(messages_df), allowMissingColumns=True)
            .filter(is_hot_key)
        )
        df = df.filter(~is_hot_key).unionByName(
            merge_by_keys(salted_df, hot_keys.join_keys, bundles.as_bundles, df.schema)
        )
    return merge_by_keys(df, ["id"], finish, schema)
