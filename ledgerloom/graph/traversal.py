"""Shared utilities for iterative graph algorithms: vertex ids, edge partitioning and value propagation."""

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from ledgerloom.graph.edges import ENDPOINT_COLUMNS, explode_endpoints
from ledgerloom.graph.shortcuts import CombineLegs, add_shortcut_edges
from ledgerloom.plans.scratch import MaterializedTable, save
from ledgerloom.plans.skew import SALT_COLUMN, HotKeys, fits_broadcast, salted_join
from ledgerloom.session import shuffle_partitions, using_settings

# Hops between checkpoints to shared storage. Bounds how much Spark recomputes after losing an executor.
HOPS_PER_CHECKPOINT = 5
# A traversal that has not converged after this many hops has hit a long chain of accounts.
SHALLOW_HOPS = 30
# A small graph gets one task per this many edges, rather than all of the session's shuffle partitions.
EDGES_PER_TASK = 20_000


@dataclass(frozen=True)
class Network:
    """A graph keyed by 64-bit ids, which shuffle, compare and aggregate much faster than account names.

    `accounts` has `id`, `account` and the `sent` and `received` transaction counts. `links` has `src`, `dst`,
    the edge's `transaction_count`, and its endpoints' sent counts as `src_sent` and `dst_sent`.
    """

    accounts: MaterializedTable
    links: DataFrame

    @classmethod
    def of(
        cls, edges: DataFrame, id_order: Sequence[Column | str] = ("account",)
    ) -> "Network":
        """Build a graph from `account_edges`, assigning increasing but non-consecutive ids in `id_order`."""
        materialized = save(edges.select(*ENDPOINT_COLUMNS, "transaction_count"))
        sent = F.sum(when(col("outgoing"), col("transaction_count")).otherwise(0))
        received = F.sum("transaction_count") - sent
        totals = (
            explode_endpoints(materialized.rows)
            .groupBy("account")
            .agg(sent.alias("sent"), received.alias("received"))
        )
        accounts = save(
            totals.orderBy(*id_order).withColumn("id", monotonically_increasing_id())
        )
        indexed_edges = materialized.rows
        for name_column, id_column in zip(ENDPOINT_COLUMNS, ("src", "dst")):
            id_lookup = accounts.rows.select("account", "id", "sent").toDF(
                name_column, id_column, f"{id_column}_sent"
            )
            indexed_edges = HotKeys.find(
                materialized.rows, [name_column], materialized.count
            ).join(indexed_edges, id_lookup)
        return cls(accounts, indexed_edges.drop(*ENDPOINT_COLUMNS))

    def named(self, values: DataFrame) -> DataFrame:
        """Replace `id` with `account` in a DataFrame that has one row per id."""
        return self.accounts.rows.select("id", "account").join(values, "id").drop("id")


@dataclass(frozen=True)
class PartitionedEdges:
    """Directed edges from `src` to `dst`, prepared by `laid_out` for repeated joins."""

    rows: DataFrame
    hubs: HotKeys

    def follow(self, values: DataFrame) -> DataFrame:
        """Join each row of `values` to the outgoing edges of its `id`."""
        return self._join(values, lit(True), "inner")

    def follow_if(self, values: DataFrame, condition: Column) -> DataFrame:
        """Like `follow`, but a left join: rows that fail `condition` or have no outgoing edge get a null `dst`."""
        return self._join(values, condition, "left")

    def _join(self, values: DataFrame, condition: Column, how: str) -> DataFrame:
        condition &= col("id") == col("src")
        if self.hubs.lanes:
            values = values.withColumn(
                "id_lane", explode(sequence(lit(0), self.hubs.lane_count(["id"]) - 1))
            )
            condition &= col("id_lane") == col(SALT_COLUMN)
        return values.join(self.rows, condition, how)


@contextmanager
def laid_out(links: DataFrame) -> Iterator[PartitionedEdges]:
    """Prepare edges once for reuse by every hop materialized inside the `with` block.

    Small edge tables are broadcast. Larger ones are partitioned and sorted by join key and cached, with hot keys
    salted, so each hop shuffles only the values and never the edges. A lost cache is rebuilt from shared storage.
    Since size and skew are already known, AQE would only add replanning overhead after every hop, so it is
    disabled in the block and the number of shuffle partitions is derived from the edge count.
    """
    spark = links.sparkSession
    materialized = save(links)
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": min(
            1 + materialized.count // EDGES_PER_TASK, shuffle_partitions(spark)
        ),
        # Lets all hops share one compiled class.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with ExitStack() as cleanup:
        cleanup.callback(materialized.discard)
        can_broadcast = fits_broadcast(materialized)
        hot_keys = (
            HotKeys(("src",), {})
            if can_broadcast
            else HotKeys.find(materialized.rows, ["src"], materialized.count)
        )
        cleanup.enter_context(using_settings(spark, static_plan_conf))
        if can_broadcast:
            edges = broadcast(materialized.rows)
        else:
            edges = (
                hot_keys.scatter(materialized.rows)
                .repartition(*hot_keys.join_keys)
                .sortWithinPartitions(*hot_keys.join_keys)
            )
            cleanup.callback(edges.persist().unpersist)
        yield PartitionedEdges(edges, hot_keys)


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, times: int
) -> DataFrame:
    """Apply `step` a fixed number of times, checkpointing periodically to truncate the lineage."""
    checkpoint = None
    for iteration in range(1, times + 1):
        state = step(state)
        if iteration % HOPS_PER_CHECKPOINT == 0 or iteration == times:
            checkpoint = _replace_checkpoint(checkpoint, save(state))
            state = checkpoint.rows
    return state


def propagate_min_values(
    links: DataFrame,
    seeds: DataFrame,
    offer: Column,
    join_legs: CombineLegs = operator.add,
) -> DataFrame:
    """Return the minimum `value` that can reach each `id` over `links`, starting from `seeds` (`id`, `value`).

    `offer` is the message sent along an edge, computed from its `leg` and its source's `value`; null sends nothing.
    Only ids whose value just improved send messages, and the traversal converges when none improves. After
    `SHALLOW_HOPS` hops it continues with shortcut edges, whose `leg` values are computed by `join_legs`.
    """
    state = _run_relaxation(
        links,
        seeds.select("id", "value", lit(True).alias("improved")),
        offer,
        SHALLOW_HOPS,
    )
    if state.metrics["improved"]:
        state = _replace_checkpoint(
            state,
            _run_relaxation(
                add_shortcut_edges(links, join_legs), state.rows, offer, math.inf
            ),
        )
    return state.rows.drop("improved")


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Add the reverse of every edge and deduplicate the (`src`, `dst`) pairs."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return links.select(inline(array(forward, backward))).distinct()


def mirror_id(account_id: Column | str) -> Column:
    """Map an account id to its negative counterpart in the reversed graph, or vice versa."""
    return bitwise_not(account_id)


def add_mirrored_edges(links: DataFrame) -> DataFrame:
    """Add a reversed copy of the edges keyed by `mirror_id`, so that one traversal covers both directions."""
    reversed_edge = struct(mirror_id("dst").alias("src"), mirror_id("src").alias("dst"))
    return links.select(inline(array(struct("src", "dst"), reversed_edge)))


def join_endpoint_values(
    edges: MaterializedTable, endpoints: tuple[str, str], values: DataFrame
) -> DataFrame:
    """Inner-join the two-column `values` to both endpoints of each edge, adding `<endpoint>_value` columns."""
    joined = edges.rows
    for endpoint in endpoints:
        joined = HotKeys.find(edges.rows, [endpoint], edges.count).join(
            joined, values.toDF(endpoint, f"{endpoint}_value")
        )
    return joined


def label_groups(members: DataFrame, name: str, size: str) -> DataFrame:
    """Replace each `account`'s `group` with the group's smallest account as `name` and member count as `size`."""
    materialized = save(members.select("account", "group"))
    groups = materialized.rows.groupBy("group").agg(
        F.min("account").alias(name), count("*").alias(size)
    )
    return salted_join(
        materialized.rows, groups, ["group"], fact_count=materialized.count
    ).drop("group")


def _run_relaxation(
    links: DataFrame, state: DataFrame, offer: Column, max_hops: float
) -> MaterializedTable:
    checkpoint, hops = None, 0
    with laid_out(links) as edges:
        while checkpoint is None or (
            checkpoint.metrics["improved"] and hops < max_hops
        ):
            for _ in range(HOPS_PER_CHECKPOINT):
                state = _relax_edges(edges, state, offer)
            checkpoint = _replace_checkpoint(
                checkpoint, save(state, improved=count_if("improved"))
            )
            state, hops = checkpoint.rows, hops + HOPS_PER_CHECKPOINT
    return checkpoint


def _relax_edges(edges: PartitionedEdges, state: DataFrame, offer: Column) -> DataFrame:
    """Propagate values by one hop. `state` appears once in the plan, so chained hops grow it only linearly."""
    current_value = struct("id", col("value").alias("held"), "value")
    message = struct(
        col("dst").alias("id"), lit(None).alias("held"), offer.alias("value")
    )
    return (
        edges.follow_if(state, col("improved"))
        .select(inline(array(current_value, message)))
        .filter(col("id").isNotNull() & col("value").isNotNull())
        .groupBy("id")
        .agg(
            F.min("value").alias("value"),
            (~F.min("value").eqNullSafe(F.min("held"))).alias("improved"),
        )
    )


def _replace_checkpoint(
    old: MaterializedTable | None, new: MaterializedTable
) -> MaterializedTable:
    if old is not None:
        old.discard()
    return new
