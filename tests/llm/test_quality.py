import math
import random
from collections import Counter

import pytest
import sentencepiece

from ledgerloom.llm import queries
from ledgerloom.llm.quality.fertility import assess_quality, drop_low_quality
from ledgerloom.llm.recipe import quality_vocabularies
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    make_docs_df,
    make_docs_from_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def random_words(seed, min_char, max_char):
    rng = random.Random(seed)
    return " ".join(
        "".join(chr(rng.randint(ord(min_char), ord(max_char))) for _ in range(4))
        for _ in range(200)
    )


def test_corpus_matches_reference_and_labels(spark, corpus_dir, corpus_rows):
    verdicts = queries.quality_verdicts(spark, corpus_dir)
    assert_rows_equal(
        verdicts.select(BASE_COLUMNS),
        [reference_base_metrics(*row) for row in corpus_rows],
    )
    labelled = verdicts.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    false_rejections = labelled.filter(
        "quality = 1 AND NOT base_failed AND NOT kept"
    ).count()
    assert pass_rates[0] < 0.15 and false_rejections <= 1


def test_edge_case_rows_match_reference(odd, crowded):
    docs = with_conflicting_columns(odd, "kept", "measures", "peers", "n_words")
    assessed = assess_quality(docs, quality_vocabularies())
    assert_rows_equal(
        assessed.select(BASE_COLUMNS),
        [reference_base_metrics(*row) for row in EDGE_CASE_ROWS],
    )
    filtered = drop_low_quality(docs, quality_vocabularies())
    assert filtered.dtypes == docs.dtypes
    assert_rows_equal(
        filtered.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (6, 6, 7, 7, None, None, 2**62)],
    )


def test_per_document_repetition_counts_and_rule_boundaries(spark):
    prefix = " ".join(f"w{i}" for i in range(25))
    texts = [
        "a b\n \na b\n \na b ",
        "a b a",
        prefix + " x" * 25,
        prefix + " x" * 26,
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    assessed = assess_quality(
        make_docs_from_texts(spark, texts), quality_vocabularies()
    ).orderBy("doc_id")
    assert [
        (row.n_dup_lines, row.n_repeat_words, row.base_failed)
        for row in assessed.collect()
    ] == [
        (1, 6, True),
        (0, 0, True),
        (0, 25, False),
        (0, 26, True),
        (0, 0, True),
        (0, 0, False),
    ]


def test_token_metrics_match_sentencepiece(spark):
    path = quality_vocabularies()[0]
    text = f"{generate_text(1, 70)} 𐌰𐌱 naïve"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = model.encode(text)
    entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    expected = (
        "Latin",
        len(text.replace(" ", "")) / len(ids),
        sum(map(model.is_byte, ids)) / len(ids),
        entropy,
    )
    actual = assess_quality(make_docs_from_texts(spark, [text]), [path])
    assert_rows_equal(
        actual.select("script", "chars_per_token", "fallback_share", "token_entropy"),
        [expected],
    )


def test_bands_are_per_language_and_limits_are_per_script(spark):
    # Deliberately corrupted test data: table fragments and random rare characters.
    make_table_text = lambda seed: " | ".join(
        dict.fromkeys(generate_text(seed, 190).split())
    )
    rows = [
        *[(i, generate_text(i, 150 + 3 * i), "en") for i in range(40)],
        *[(100 + i, make_table_text(i), "tables") for i in range(10)],
        (200, make_table_text(0), "en"),
        (201, random_words(1, "Ꜣ", "ꝯ"), "alone"),
        (202, random_words(2, "क", "ह"), "hi"),
    ]
    rejected = assess_quality(make_docs_df(spark, rows), quality_vocabularies()).filter(
        "NOT kept"
    )
    assert_rows_equal(
        rejected.select("doc_id", "outside"),
        [(200, ["token_entropy"]), (201, ["chars_per_token", "fallback_share"])],
    )


@pytest.mark.parametrize(("copies", "near"), [(22, False), (200, False), (22, True)])
def test_many_low_quality_duplicates_do_not_widen_bands(spark, copies, near):
    # Deliberately corrupted test data: table fragments, one of which is duplicated in at least a third of the rows.
    clean = [generate_text(i, 200 + i) for i in range(40)]
    low_quality = [
        " | ".join(dict.fromkeys(generate_text(seed, 190).split())) for seed in range(4)
    ]
    duplicates = [
        replace_words(low_quality[0], 2 * i) if near else low_quality[0]
        for i in range(copies)
    ]
    docs = make_docs_from_texts(spark, clean + low_quality + duplicates)
    assessed = assess_quality(docs, quality_vocabularies()).orderBy("doc_id").collect()
    assert (
        len(
            {
                (row.base_failed, int(2 * math.log2(row.n_tokens + 1)))
                for row in assessed
            }
        )
        == 1
    )
    assert [row.kept for row in assessed] == [True] * len(clean) + [False] * len(
        low_quality + duplicates
    )
    assert_rows_equal(
        drop_low_quality(docs, quality_vocabularies()).select("doc_id", "text"),
        list(enumerate(clean)),
    )


def test_empty_input(empty):
    assert drop_low_quality(empty, quality_vocabularies()).collect() == []
