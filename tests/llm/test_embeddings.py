import math

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.dedup.embeddings import group_similar_embeddings
from ledgerloom.llm.dedup.hnsw import Graph
from ledgerloom.llm.dedup.vector_shards import RangeSearch, Shard, l2_normalize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import connected_components, with_conflicting_columns


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def build_range_search(vectors):
    graph = Graph.build(
        vectors.astype(np.float32), degree=16, beam=48, guest_similarity=0.9
    )
    shard = Shard(np.arange(len(vectors)), np.ones(len(vectors), int), vectors, graph)
    return RangeSearch(Shard.from_bytes(shard.to_bytes()), 0.9)


def test_embedding_duplicates_match_brute_force(spark, corpus_dir):
    rows = (
        spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    adjacency = reference_adjacency(np.array([row.embedding for row in rows]))
    root_ids = [
        rows[label].vec_id
        for label in connected_components(len(rows), np.argwhere(adjacency))
    ]
    expected = [
        (row.vec_id, edge_mask.sum(), root_id, row.vec_id == root_id)
        for row, edge_mask, root_id in zip(rows, adjacency, root_ids)
    ]
    assert_rows_equal(
        queries.embedding_duplicates(spark, corpus_dir).drop("audited_recall"), expected
    )


def test_finds_injected_pairs_and_dense_cluster_without_false_positives(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((4000, 64)))
    cluster = make_vectors_at_cosine(np.repeat(base[:1], 2500, axis=0), 0.95, rng)
    injected = [
        make_vectors_at_cosine(base[1:501], 0.9001, rng),
        make_vectors_at_cosine(base[501:801], 0.8999, rng),
        base[[900] * 200],
    ]
    vectors = np.vstack([base, *injected, cluster])
    embeddings_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    result_pdf = (
        group_similar_embeddings(embeddings_df).toPandas().sort_values("vec_id")
    )
    adjacency = reference_adjacency(vectors)
    counts = result_pdf.n_links.to_numpy()
    expected_counts = adjacency.sum(axis=1)
    component_ids = result_pdf.component_id.to_numpy()
    assert (
        (counts <= expected_counts).all()
        and counts.sum() >= 0.99 * expected_counts.sum()
        and result_pdf.audited_recall.min() >= 0.98
    )
    assert np.mean(component_ids[4000:4500] == np.arange(1, 501)) >= 0.95
    assert np.array_equal(counts[1:501], counts[4000:4500]) and np.array_equal(
        component_ids[4500:4800], np.arange(4500, 4800)
    )
    assert set(component_ids[4800:5000]) == {900} and set(component_ids[5000:]) == {0}


def test_audit_increases_beam_width_to_meet_target_recall():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((6000, 64)))
    search = build_range_search(vectors)
    query_vectors = make_vectors_at_cosine(vectors[:1000], 0.901, rng)
    measure_recall = (
        lambda width: sum(
            len(query_indices)
            for query_indices, _ in search.matches(query_vectors[400:], width)
        )
        / 600
    )
    beam_width, recall = search.audited_beam(query_vectors, 2, 0.98, 400)
    assert (
        2 < beam_width <= 128
        and recall >= 0.98
        and measure_recall(2) < 0.9
        and measure_recall(beam_width) >= 0.96
    )


def test_range_search_returns_all_matches_when_count_exceeds_beam_width():
    rng = np.random.default_rng(2)
    centre = l2_normalize(rng.standard_normal((1, 64)))
    vectors = np.vstack(
        [
            make_vectors_at_cosine(np.repeat(centre, 300, axis=0), 0.91, rng),
            rng.standard_normal((2000, 64)),
        ]
    )
    assert (
        sum(
            len(query_indices)
            for query_indices, _ in build_range_search(
                l2_normalize(rng.permutation(vectors))
            ).matches(centre, 16)
        )
        == 300
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_handles_edge_case_vectors(spark, crowded, kind):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    cases = [
        *[
            ((10 + i, vector), (0, 10 + i, True))
            for i, vector in enumerate(invalid_vectors)
        ],
        *[((1, [1.0, 0.0]), (3, 1, True))] * 2,
        ((2, [1e38, 1e30]), (3, 1, False)),
        ((None, [1e-30, 0.0]), (3, 1, False)),
        ((None, [0.0, 1.0]), (0, None, True)),
        ((3, [-1.0, 0.0]), (0, 3, True)),
        ((4, [1.0, 0.0, 0.0, 0.0]), (1, 4, True)),
        ((5, [9.0, 3.0, 3.0, 1.0]), (1, 4, False)),
        ((6, [2.0]), (0, 6, True)),
    ]
    embeddings_df = spark.createDataFrame(
        [row for row, _ in cases], f"vec_id long, embedding array<{kind}>"
    )
    result_df = group_similar_embeddings(
        with_conflicting_columns(embeddings_df, "node", "kept", "shard")
    ).drop("audited_recall")
    assert_rows_equal(result_df, [(row[0], *expected) for row, expected in cases])


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_embeddings(
            spark.createDataFrame([], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )
