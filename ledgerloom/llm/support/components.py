"""Build connected components from candidate buckets without enumerating every pair in a bucket."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.graph.components import connected_components
from ledgerloom.llm.support.arrays import align_batches_to_groups
from ledgerloom.llm.support.frames import materialize
from ledgerloom.plans.scratch import MaterializedTable
from ledgerloom.plans.skew import lookup_join, salted_join
from ledgerloom.session import parallelism

EDGES_PER_TASK = 250_000

# Takes complete tiles sorted by `tile` and returns (`left`, `right`) edges connecting the matching nodes in each tile.
TileMatcher = Callable[[pa.RecordBatch], pa.RecordBatch]


def filter_bucket_collisions(df: DataFrame, member_col: str) -> DataFrame:
    """Return the rows whose `bucket` contains more than one distinct value of `member_col`.

    Collisions are detected with an aggregate that supports map-side combining. Both sides of the join then come
    directly from a shuffle, so adaptive query execution can split any number of skewed buckets.
    """
    colliding_buckets = (
        df.groupBy("bucket")
        .agg((F.min(member_col) != F.max(member_col)).alias("shared"))
        .filter("shared")
    )
    return df.join(
        materialize(colliding_buckets.select("bucket")).rows, "bucket", "semi"
    )


def match_within_buckets(
    members: DataFrame,
    tile_matcher: TileMatcher,
    memory_fraction: Column,
    prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> MaterializedTable:
    """Return edges with the same connected components as all matching `node` pairs that share a `bucket`.

    `memory_fraction` is the fraction of a task's memory that a member uses. A bucket whose total exceeds 1 is
    hash-partitioned into blocks that are matched independently, which connects a large group of near-duplicates
    in linear time. Only members still outside their bucket's largest component are then compared with the other
    blocks, one block pair per tile, so no match is missed. `prefilter` can drop members that provably have no
    match before this cross-block pass.
    """
    oversized_buckets = materialize(
        members.groupBy("bucket")
        .agg(_block_count(memory_fraction).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    with_block_counts = lookup_join(members, oversized_buckets, ["bucket"], "left")
    edges = materialize(
        _match_blocks(with_block_counts, tile_matcher, _assign_block("blocks"))
    )
    if not oversized_buckets.count:
        return edges
    candidates = prefilter(lookup_join(members, oversized_buckets, ["bucket"], "semi"))
    with_components = candidates.join(
        materialize(_find_components(edges)).rows, "node", "left"
    ).withColumn("group", coalesce("group", "node"))
    tiles = _expand_block_pairs(materialize(with_components).rows, memory_fraction)
    cross_block_edges = _match_blocks(
        tiles, tile_matcher, least("block", "partner"), greatest("block", "partner")
    )
    return materialize(edges.rows.union(cross_block_edges).distinct())


def aggregate_over_components(
    nodes: DataFrame, edges: MaterializedTable, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Replace each named column with its minimum or maximum over the connected component. One row per `node`."""
    if not edges.count:
        return nodes
    connected_nodes = materialize(
        nodes.select("node", *aggregates).join(_find_components(edges), "node")
    )
    agg_struct = struct(
        *[aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    ).alias("whole")
    component_aggs = connected_nodes.rows.groupBy("group").agg(agg_struct)
    node_aggs = salted_join(
        connected_nodes.rows.select("node", "group"),
        component_aggs,
        ["group"],
        fact_count=connected_nodes.count,
    )
    merged = nodes.join(node_aggs.select("node", "whole"), "node", "left")
    return merged.withColumns(
        {name: coalesce(f"whole.{name}", name) for name in aggregates}
    ).drop("whole")


def _find_components(edges: MaterializedTable) -> DataFrame:
    return connected_components(
        edges.rows.coalesce(1 + edges.count // EDGES_PER_TASK)
    ).toDF("node", "group")


def _block_count(memory_fraction: Column) -> Column:
    return least(ceil(F.sum(memory_fraction)), count("*"))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("bucket", "node"), block_count_col)


def _match_blocks(
    members: DataFrame, tile_matcher: TileMatcher, *block_ids: Column
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(tile_matcher, align_batches_to_groups(batches, "tile"))

    tiled_df = members.withColumn("tile", xxhash64("bucket", *block_ids)).drop(
        "bucket", "blocks", "block", "partner"
    )
    sorted_df = tiled_df.repartition(
        parallelism(members.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return sorted_df.mapInArrow(match_partition, "left long, right long")


def _expand_block_pairs(members: DataFrame, memory_fraction: Column) -> DataFrame:
    """Assign each member a `block` and emit one row per `partner` block to compare it with.

    Pairs of blocks within the largest component are skipped.
    """
    component_stats = members.groupBy("bucket", "group").agg(
        F.sum(memory_fraction).alias("load"), count("*").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("load", "size", "group")).alias("main"),
        F.sum("load").alias("load"),
        F.sum("size").alias("size"),
    )
    outside_main_count = col("size") - col("main.size")
    unresolved_buckets = bucket_stats.filter(outside_main_count > 0).select(
        "bucket",
        col("main.group").alias("main_group"),
        least(ceil("main.load"), "main.size").alias("main_blocks"),
        least(floor(col("load") - col("main.load")) + 1, outside_main_count).alias(
            "stray_blocks"
        ),
    )
    is_outside_main = col("group") != col("main_group")
    main_block = col("stray_blocks") + _assign_block("main_blocks")
    partner_count = col("stray_blocks") + when(
        is_outside_main, col("main_blocks")
    ).otherwise(0)
    return (
        lookup_join(members, materialize(unresolved_buckets), ["bucket"])
        .withColumn(
            "block",
            when(is_outside_main, _assign_block("stray_blocks")).otherwise(main_block),
        )
        .withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
        .filter(col("partner") != col("block"))
        .drop("group", "main_group", "main_blocks", "stray_blocks")
    )
