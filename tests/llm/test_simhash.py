import random
from itertools import combinations
from math import comb

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import queries
from ledgerloom.llm.dedup.simhash import (
    SimHashPolicy,
    find_hamming_edges,
    drop_near_duplicates,
    group_near_duplicates,
    build_probe_plans,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    connected_components,
    make_docs_from_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    pairs = combinations(range(len(fingerprints)), 2)
    return connected_components(
        len(fingerprints),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    labels = reference_components(fingerprints)
    get_doc_ids = lambda label: [
        row[0]
        for row, row_label in zip(rows, labels)
        if row_label == label and row[0] is not None
    ]
    return [
        (row[0], bits, min(get_doc_ids(label), default=None))
        for row, bits, label in zip(rows, fingerprints, labels)
    ]


def test_corpus_matches_reference(spark, corpus_dir, corpus_rows):
    expected = [
        (doc_id, f"{bits:016x}", group)
        for doc_id, bits, group in reference_groups(corpus_rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, corpus_dir), expected)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})


def test_edge_case_rows_match_reference(odd, crowded):
    actual = group_near_duplicates(
        with_conflicting_columns(odd, "node", "fingerprint")
    ).collect()
    assert_rows_equal(
        [(doc_id, bits % 2**64, group) for doc_id, bits, group in actual],
        reference_groups(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 1_000_000), (4, 7), (1, 1_000_000), (5, 1_000_000)]
)
def test_hamming_edges_are_exact_at_distance_threshold_and_in_skewed_buckets(
    spark, distance, block_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(120):
        bits = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(
                bits := bits
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), distance + rng.randint(0, 1))
                )
            )
    fingerprints = sorted(fingerprints | {rng.getrandbits(22) for _ in range(150)})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    policy = SimHashPolicy(max_distance=distance, block_size=block_size)
    edges = find_hamming_edges(
        spark.createDataFrame(zip(signed), "node long"), policy
    ).rows.collect()
    actual = connected_components(
        len(fingerprints),
        [(signed.index(left), signed.index(right)) for left, right in edges],
    )
    assert actual == reference_components(fingerprints, distance)


def test_probe_plans_cover_hamming_balls_exactly_once():
    flips = [(plan.shift, flip) for plan in build_probe_plans(4) for flip in plan.flips]
    assert len(flips) == len(set(flips)) == (1 + 32 + comb(32, 2)) + (1 + 32)
    assert not any(
        flip & plan.cell_bits for plan in build_probe_plans(4) for flip in plan.flips
    )


def test_keeps_first_of_exact_and_near_duplicates(spark):
    text = generate_text(1, 3000)
    docs = make_docs_from_texts(
        spark,
        [
            generate_text(2, 300),
            text,
            text.upper(),
            replace_words(text, 5),
            *[text] * 50,
            generate_text(3, 300),
        ],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [
        0,
        1,
        54,
    ]


def test_deduplicates_identical_rows_and_blank_texts_preserving_columns(odd):
    docs = with_conflicting_columns(odd, "rank", "node", "smallest")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_ids = (1, 4, 5, 6, 7, 7, None, None, -8, 2**62)
    assert_rows_equal(
        deduplicated.select("doc_id", "rank"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_empty_input(empty):
    assert (
        group_near_duplicates(empty).collect()
        == drop_near_duplicates(empty).collect()
        == []
    )
