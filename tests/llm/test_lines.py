import math
from collections import Counter, defaultdict

import pytest
import regex

from ledgerloom.llm import queries
from ledgerloom.llm.dedup.lines import (
    VARIABLE_TOKEN_PATTERN,
    LinePolicy,
    drop_template_lines,
    find_recurring_templates,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_docs_from_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)

# Synthetic usernames.
USERS = "ana bo cy di ed flo gus hal".split()


def reference_cleaned_texts(rows):
    """Return (doc_id, text) pairs with template lines removed, using in-memory token counts per leaf."""

    def tokenize(line):
        words = split_words(line)
        masked = [
            None if regex.search(VARIABLE_TOKEN_PATTERN, word) else word
            for word in words
        ]
        return next(
            (
                tuple(tokens)
                for tokens in (masked, words)
                if regex.search(r"\pL", " ".join(filter(None, tokens)))
            ),
            None,
        )

    def extract_template(tokens):
        support = [
            token and token_counts[len(tokens), tokens[:2], position, token]
            for position, token in enumerate(tokens)
        ]
        ranked = sorted(filter(None, support), reverse=True)
        min_support = ranked[
            : max(math.ceil(0.6 * len(ranked)), 4 - tokens.count(None))
        ][-1]
        return tuple(
            token if (count or 0) >= min_support else None
            for token, count in zip(tokens, support)
        )

    tokens_by_line = {
        line: tokens
        for row in rows
        for line in row[1].split("\n")
        if (tokens := tokenize(line))
    }
    token_counts = Counter(
        (len(seq), seq[:2], *entry)
        for seq in set(tokens_by_line.values())
        for entry in enumerate(seq)
    )
    templates = {
        line: extract_template(tokens) for line, tokens in tokens_by_line.items()
    }
    docs_by_template = defaultdict(dict)
    for doc_id, text, *_ in rows:
        for line in filter(templates.get, text.split("\n")):
            docs_by_template[templates[line]].setdefault(text, doc_id)
    should_keep = lambda id_by_text, text: len(id_by_text) < 5 or text == min(
        id_by_text, key=id_by_text.get
    )
    filter_lines = lambda text: [
        line
        for line in text.split("\n")
        if should_keep(docs_by_template[templates.get(line)], text)
    ]
    return [(doc_id, "\n".join(filter_lines(text))) for doc_id, text, *_ in rows]


def test_corpus_matches_reference(spark, corpus_dir, corpus_rows):
    expected = reference_cleaned_texts(corpus_rows)
    assert_rows_equal(
        queries.deduplicated_lines(spark, corpus_dir).select("doc_id", "text"), expected
    )
    assert (
        0.05
        < sum(row[1] != cleaned[1] for row, cleaned in zip(corpus_rows, expected))
        / len(expected)
        < 0.5
    )


def test_oversized_leaves_produce_same_templates(spark, corpus_rows, crowded):
    cleaned = drop_template_lines(
        make_docs_df(spark, corpus_rows), LinePolicy(leaf_tokens=100)
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text"), reference_cleaned_texts(corpus_rows)
    )


@pytest.mark.parametrize("leaf_tokens", [1, 1_000_000])
def test_masks_variable_fields_and_preserves_prose(spark, leaf_tokens):
    bodies = [
        f"He said {user}\n\nPosted by {generate_text(user, 8)}\n---" for user in USERS
    ]
    texts = [
        f"Posted by {user} on 2020-01-0{day} in {user}land with {day * 7} comments\n{body}\nAll rights reserved."
        for day, (user, body) in enumerate(zip(USERS, bodies))
    ]
    docs = make_docs_from_texts(spark, texts)
    policy = LinePolicy(leaf_tokens=leaf_tokens)
    expected = [(texts[0], []), *[(body, [0, 5]) for body in bodies[1:]]]
    assert_rows_equal(
        drop_template_lines(docs, policy).select("text", "dropped_lines"), expected
    )
    templates = [
        ("Posted by <*> on <*> in <*> with <*> comments", 8),
        ("All rights reserved.", 8),
    ]
    assert_rows_equal(find_recurring_templates(docs, policy), templates)


def test_template_frequency_counts_distinct_texts(spark):
    texts = [
        *[f"in five\n{user}" for user in USERS[:5]],
        *[f"in four\nin four\n{user}" for user in USERS[:4]] * 3,
    ]
    cleaned = drop_template_lines(
        make_docs_from_texts(spark, texts), LinePolicy(keep_first=False)
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text"), enumerate([*USERS[:5], *texts[5:]])
    )


def test_removes_only_shared_line_from_edge_case_rows(spark, crowded):
    rows = [
        (doc_id, text if text is None else f"{text}\nBack to top", *rest)
        for doc_id, text, *rest in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*rows, (99, "Back to top")]),
        "digest",
        "template",
        "Dropped_Lines",
    )
    cleaned = drop_template_lines(docs)
    expected = [
        (row if row[0] == -8 else original)[:2]
        for row, original in zip(rows, EDGE_CASE_ROWS)
    ]
    assert_rows_equal(
        cleaned.select("doc_id", "text", "digest"),
        [(*row, "mine") for row in [*expected, (99, "")]],
    )
    assert cleaned.columns == [*docs.drop("dropped_lines").columns, "dropped_lines"]


def test_empty_input_and_null_or_empty_texts(spark, empty):
    assert drop_template_lines(empty).collect() == []
    assert_rows_equal(
        drop_template_lines(make_docs_from_texts(spark, [None, ""])).select("text"),
        [(None,), ("",)],
    )
