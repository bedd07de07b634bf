"""Detect near-duplicate embeddings with sharded HNSW search.

Identical vectors are deduplicated and the rest are hash-partitioned into shards, so dense clusters cause no skew.
One task builds each shard's HNSW graph, then every vector is matched against every shard. Cosine similarity is
symmetric, so each shard pair needs only one task: one shard queries the other and a match counts for both vectors.
Each task measures its recall, increases its beam width as needed, and emits only match counts and a spanning forest.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)

from ledgerloom.llm.dedup.hnsw import Graph
from ledgerloom.llm.dedup.vector_shards import RangeSearch, Shard, l2_normalize
from ledgerloom.llm.support.arrays import UnionFind
from ledgerloom.llm.support.components import aggregate_over_components
from ledgerloom.llm.support.frames import materialize
from ledgerloom.plans.scratch import MaterializedTable
from ledgerloom.plans.skew import lookup_join


@dataclass(frozen=True)
class EmbeddingPolicy:
    """Settings for HNSW indexing, search and sharding.

    `degree` and `build_beam` control graph construction. Searches start at width `beam` and must reach `min_recall`.
    There are at least `min_shards` shards, and enough to keep each within `shard_vectors` and `shard_components`.
    Total work grows with the shard count, so make shards as large as task memory allows.
    """

    min_cosine: float = 0.9
    min_recall: float = 0.98
    audit_size: int = 400
    degree: int = 16
    build_beam: int = 48
    beam: int = 32
    min_shards: int = 4
    shard_vectors: int = 100_000
    shard_components: int = 2**23


def group_similar_embeddings(
    embeddings: DataFrame, policy: EmbeddingPolicy = EmbeddingPolicy()
) -> DataFrame:
    """Group rows with `vec_id` and `embedding` into connected components of near duplicates.

    Returns `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` for each row. `n_links` counts the other
    rows found with similarity of at least `min_cosine`. `component_id` is the smallest id in the component, and
    `kept` is true if it equals the row's id. `audited_recall` is the minimum recall measured across tasks.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing. Vectors of different
    dimensions never match. Duplicate rows match each other and get the same result. `component_id` is null only
    if all ids in the component are null. Other columns are ignored. Empty input produces empty output.
    """
    hashed_vectors = embeddings.select(
        "vec_id",
        "embedding",
        when(_is_valid_embedding(), xxhash64("embedding")).alias("node"),
    )
    distinct_vectors = materialize(
        hashed_vectors.filter(isnotnull("node"))
        .groupBy("node")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("smallest"),
        ),
        components=F.sum(size("embedding")),
    )
    shard_count_estimates = (
        distinct_vectors.count / policy.shard_vectors,
        (distinct_vectors.metrics["components"] or 0) / policy.shard_components,
    )
    num_shards = math.ceil(max(policy.min_shards, *shard_count_estimates))
    graphs = materialize(_build_graphs(distinct_vectors.rows, num_shards, policy))
    search_results = _search_graphs(graphs.rows, num_shards, policy)
    edges = search_results.rows.filter(col("node") != col("root")).select(
        "node", "root"
    )
    degrees = search_results.rows.groupBy("node").agg(F.sum("matches").alias("matches"))
    n_links = col("copies") - 1 + coalesce("matches", lit(0))
    matched_nodes = materialize(
        aggregate_over_components(
            distinct_vectors.rows.drop("embedding"), materialize(edges), smallest=F.min
        )
        .join(degrees, "node", "left")
        .select("node", "smallest", n_links.alias("n_links"))
        .filter(col("n_links") > 0)
    )
    for table in (distinct_vectors, graphs, search_results):
        table.discard()
    component_id = coalesce("smallest", "vec_id")
    return lookup_join(
        hashed_vectors.drop("embedding"), matched_nodes, ["node"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(search_results.metrics["recall"]).cast("double").alias("audited_recall"),
    )


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity.
    is_finite = forall(
        "embedding", lambda value: isnotnull(value) & (F.abs(value) < math.inf)
    )
    return is_finite & exists("embedding", lambda value: value != 0)


def _build_graphs(
    distinct_vectors: DataFrame, num_shards: int, policy: EmbeddingPolicy
) -> DataFrame:
    def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        graph = Graph.build(
            l2_normalize(vectors).astype(np.float32),
            policy.degree,
            policy.build_beam,
            policy.min_cosine,
        )
        shard = Shard(
            table["node"].to_numpy(), table["copies"].to_numpy(), vectors, graph
        )
        return pa.table(
            {"shard": [key[0]], "length": [key[1]], "content": [shard.to_bytes()]}
        )

    return (
        distinct_vectors.withColumns(
            {
                "shard": pmod("node", lit(num_shards)).cast("int"),
                "length": size("embedding"),
            }
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "length")
        .applyInArrow(build_shard, "shard int, length int, content binary")
    )


def _search_graphs(
    graphs: DataFrame, num_shards: int, policy: EmbeddingPolicy
) -> MaterializedTable:
    """Search all shard pairs, returning each matched `node` with its per-task `matches` count and union-find `root`."""

    def search_pair(shard_pair: pa.Table) -> pa.Table:
        if (
            len(shard_pair) == 1
            and shard_pair["shard"][0].as_py() != shard_pair["other"][0].as_py()
        ):
            # The other shard has no vectors of this dimension.
            return pa.table({})
        return _search_shard_pair(
            [
                Shard.from_bytes(content)
                for content in shard_pair.sort_by("shard")["content"].to_pylist()
            ],
            policy,
        )

    low_shard = least("shard", "other")
    high_shard = greatest("shard", "other")
    search_results = (
        graphs.withColumn(
            "other", explode(sequence(lit(0).cast("long"), lit(num_shards - 1)))
        )
        .withColumn(
            "meeting",
            (shiftright(high_shard * (high_shard + 1), 1) + low_shard).cast("int"),
        )
        .repartitionById(math.comb(num_shards + 1, 2), "meeting")
        .groupBy("meeting", "length")
        .applyInArrow(search_pair, "node long, matches long, root long, recall double")
    )
    return materialize(search_results, recall=F.min("recall"))


def _search_shard_pair(shards: list[Shard], policy: EmbeddingPolicy) -> pa.Table:
    """Query the second shard with the vectors of the first, or a single shard against itself."""
    nodes, copy_counts = (
        np.concatenate(column)
        for column in zip(*[(shard.nodes, shard.copies) for shard in shards])
    )
    queries = l2_normalize(shards[0].vectors)
    range_search = RangeSearch(shards[-1], policy.min_cosine)
    beam_width, recall = range_search.audited_beam(
        queries, policy.beam, policy.min_recall, policy.audit_size
    )
    union_find = UnionFind(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for left, match_indices in range_search.matches(queries, beam_width):
        right = match_indices + len(nodes) - len(range_search.units)
        # Drop the self-matches and mirrored pairs that occur when a shard queries itself.
        left, right = left[left < right], right[left < right]
        np.add.at(match_counts, left, copy_counts[right])
        np.add.at(match_counts, right, copy_counts[left])
        union_find.join(left, right)
    # Always emit the first row so that a task with no matches still reports its recall.
    output_mask = (match_counts > 0) | (np.arange(len(nodes)) == 0)
    columns = {
        "node": nodes,
        "matches": match_counts,
        "root": nodes[union_find.roots],
        "recall": np.full(len(nodes), recall),
    }
    return pa.table(columns).filter(output_mask)
