import random
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.dedup.minhash import Banding, find_jaccard_edges
from ledgerloom.llm.dedup.substrings import drop_repeated_substrings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    connected_components,
    make_docs_df,
    make_docs_from_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def reference_components(sets):
    inverted_index = defaultdict(list)
    for node, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(node)
    pairs = {
        pair for nodes in inverted_index.values() for pair in combinations(nodes, 2)
    }
    return connected_components(
        len(sets),
        [
            (a, b)
            for a, b in pairs
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        ],
    )


def reference_segments(text):
    """Split a text into word tuples: its paragraphs and the shorter segments between them."""
    segments = [tuple(split_words(line)) for line in text.split("\n")]
    for _ in ("between blank lines", "across them"):
        runs = groupby(segments, lambda segment: 0 < len(segment) < 20)
        segments = [
            segment
            for is_short, run in runs
            for segment in ([sum(run, ())] if is_short else run)
            if segment
        ]
    return segments


def reference_deduplicated_words(rows):
    """Yield (doc_id, retained words, removed count), deduplicating against earlier documents. Rows must be sorted by ID."""
    is_paragraph = lambda segment, text: len(segment) >= 20 or 5 <= len(segment) == len(
        split_words(text)
    )
    paragraphs = list(
        {
            segment
            for row in rows
            for segment in reference_segments(row[1])
            if is_paragraph(segment, row[1])
        }
    )
    component = dict(
        zip(
            paragraphs,
            reference_components(
                [set(word_ngrams(paragraph, 5)) for paragraph in paragraphs]
            ),
        )
    )
    first_doc_ids = {}
    for doc_id, text, *_ in rows:
        is_duplicate = lambda key: first_doc_ids.setdefault(key, doc_id) < doc_id
        drop_mask = [
            is_paragraph(segment, text) and is_duplicate(component[segment])
            for segment in reference_segments(text)
            for _ in segment
        ]
        if is_duplicate(tuple(split_words(text))):
            drop_mask = [True] * len(drop_mask)
        for start, window in enumerate(word_ngrams(split_words(text), 50)):
            if is_duplicate(window):
                drop_mask[start : start + 50] = [True] * 50
        yield doc_id, [
            word for word, dropped in zip(split_words(text), drop_mask) if not dropped
        ], sum(drop_mask)


def test_corpus_matches_reference(spark, corpus_dir, corpus_rows):
    cleaned = queries.deduplicated_substrings(spark, corpus_dir).collect()
    assert_rows_equal(
        [(row.doc_id, split_words(row.text), row.n_removed_words) for row in cleaned],
        reference_deduplicated_words(corpus_rows),
    )
    assert all(
        row.text == corpus_rows[row.doc_id][1]
        for row in cleaned
        if not row.n_removed_words
    )


def test_keeps_transitively_similar_paragraphs_only_in_first_document(spark):
    first = generate_text(1, 40)
    second = replace_words(first, 0, 1, 2, 3)
    third = replace_words(first, 0, 1, 2, 3, 36)
    dissimilar = replace_words(first, 20)
    texts = [
        f"{first}\n{first}",
        f"before\n{second}\nafter",
        f"{third}\n\nafter",
        f"before\n{first}",
        dissimilar,
    ]
    cleaned = drop_repeated_substrings(make_docs_from_texts(spark, texts))
    expected = [
        (texts[0], 80, 0),
        ("before\nafter", 40, 1),
        ("after", 40, 1),
        ("before", 40, 1),
        (dissimilar, 0, 0),
    ]
    assert_rows_equal(
        cleaned.select("text", "n_repeated_words", "n_removed_paragraphs"), expected
    )


def test_removes_repeated_fifty_word_passage_at_any_position(spark):
    passage, short, (a, b, c, d) = (
        generate_text(1, 50),
        generate_text(2, 49),
        (f"{name} {generate_text(name, 90)} {name}" for name in "abcd"),
    )
    wrapped = passage.replace(" ", "\n")
    texts = [
        f"{a} {passage} {a} {short}",
        f"é {b} {passage} {b}",
        f"{c} {wrapped}\n{c}",
        f"{d} {short} {d}",
    ]
    cleaned = (
        drop_repeated_substrings(make_docs_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == [
        texts[0],
        f"é {b} {b}",
        f"{c}\n{c}",
        texts[3],
    ]
    assert cleaned[1].removed_spans == [(len(b) + 3, len(b) + len(passage) + 4)]


def test_merges_short_lines_into_paragraphs_for_comparison(spark):
    wrap = lambda text, width, separator: separator.join(
        map(" ".join, word_ngrams(text.split(), width)[::width])
    )
    shared = generate_text(1, 40)
    unique = wrap(generate_text(2, 30), 6, "\n")
    texts = [
        wrap(shared, 8, "\n"),
        unique + "\n\n" + wrap(replace_words(shared, 0), 5, "\n"),
        generate_text(3, 25) + "\n" + wrap(shared, 10, "\n\n"),
        shared,
    ]
    cleaned = drop_repeated_substrings(make_docs_from_texts(spark, texts))
    assert_rows_equal(
        cleaned.select("doc_id", "text"),
        list(enumerate([texts[0], unique, generate_text(3, 25), ""])),
    )


def test_empties_duplicate_documents_regardless_of_length(spark):
    texts = [
        "One",
        generate_text(1, 4),
        generate_text(2, 15),
        f"{generate_text(3, 12)}\n{generate_text(4, 12)}",
        f"Title\n{generate_text(5, 30)}\nOne",
    ]
    duplicates = [*texts, replace_words(texts[2], 14)]
    cleaned = drop_repeated_substrings(make_docs_from_texts(spark, texts + duplicates))
    assert_rows_equal(
        cleaned.select("doc_id", "text"),
        list(enumerate(texts + [""] * len(duplicates))),
    )


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.999, 64)
    n_pairs = 20_000
    shingles = np.random.default_rng(0).integers(2**63, size=(n_pairs, 50))
    offsets = np.arange(n_pairs + 1) * 45
    left, right = (
        banding.keys(subset.ravel(), offsets)
        for subset in (shingles[:, :45], shingles[:, 5:])
    )
    assert (
        banding == Banding(bands=14, rows=4)
        and (left == right).any(axis=1).mean() > 0.998
    )
    assert not (left[1:] == right[:-1]).any()
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.999, 8)


@pytest.mark.parametrize("block_size", [6, 500])
def test_oversized_bucket_preserves_connected_components(spark, crowded, block_size):
    rng = random.Random(0)
    near_duplicates = [set(rng.sample(range(40), 37)) for _ in range(40)]
    chains = [
        set(range(start, start + 36))
        for base in (1000, 2000)
        for start in range(base, base + 60, 4)
    ]
    templated = [{*range(30), *range(-10 * i - 9, -10 * i)} for i in range(20)]
    sets = near_duplicates + chains + templated
    rows = [(node, sorted(shingles), 0) for node, shingles in enumerate(sets)]
    members = spark.createDataFrame(
        rows, "node long, shingles array<long>, bucket long"
    )
    assert connected_components(
        len(sets), find_jaccard_edges(members, 0.8, block_size).rows.collect()
    ) == reference_components(sets)


def test_preserves_edge_case_rows_and_empties_their_duplicates(spark, crowded):
    duplicates = [
        (9, EDGE_CASE_ROWS[5][1]),
        (None, EDGE_CASE_ROWS[7][1]),
        (None, EDGE_CASE_ROWS[-1][1]),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_ROWS + duplicates),
        "doc",
        "text_hash",
        "removed_spans",
    )
    expected = [
        *[(*row[:2], "mine") for row in EDGE_CASE_ROWS],
        *[(doc_id, "", "mine") for doc_id, _ in duplicates],
    ]
    assert_rows_equal(
        drop_repeated_substrings(docs).select("doc_id", "text", "doc"), expected
    )


def test_empty_input(empty):
    assert drop_repeated_substrings(empty).collect() == []
