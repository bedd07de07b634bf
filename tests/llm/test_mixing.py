import math
from collections import Counter

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import (
    MixPolicy,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from ledgerloom.llm.recipe import MIX_POLICY
from ledgerloom.llm.support.words import word_count
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns, split_words


def reference_targets(rows):
    """Return each row's ID, size, source size and target under the production mix, iteratively redistributing excess budget."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        share = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 2.0 * sizes[source]
            for source, weight in weights.items()
            if weight * share > 2 * sizes[source]
        }
        targets |= capped or {
            source: weight * share for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source in rows
    ]


def test_corpus_mix_meets_source_targets(spark, corpus_dir, corpus_rows):
    actual = queries.source_mix(spark, corpus_dir).collect()
    assert_rows_equal([row[:4] for row in actual], reference_targets(corpus_rows))
    for source in {row.source for row in actual}:
        rows = [row for row in actual if row.source == source]
        rate = rows[0].target / rows[0].source_size
        assert all(
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            for row in rows
        )
        stddev = math.sqrt(rate % 1 * (1 - rate % 1) * sum(row.size**2 for row in rows))
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 4 * stddev


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = spark.createDataFrame(
        [("a", 10), ("b", 30), (None, 100), ("left out", 10)],
        "source string, size long",
    )
    get_targets = lambda budget: compute_source_targets(
        sizes, MixPolicy({"a": 1, "b": 1, None: 1}, budget, 2)
    ).select("source", "target")
    assert_rows_equal(
        get_targets(1), [("a", 20.0), ("b", 60.0), (None, 70.0), ("left out", 0.0)]
    )
    assert_rows_equal(
        get_targets(9), [("a", 20.0), ("b", 60.0), (None, 200.0), ("left out", 0.0)]
    )


def test_skewed_mix_meets_targets_without_udfs_regardless_of_partitioning(
    spark, crowded
):
    doc_sizes = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'rare', 'hot') AS source", "1L AS size"
    )
    policy = MixPolicy({"rare": 3, "hot": 1})
    mix_plan = plan_mix(doc_sizes, policy)
    copies_by_source = dict(mix_plan.groupBy("source").sum("copies").collect())
    assert copies_by_source == pytest.approx({"rare": 22_500, "hot": 7_500}, rel=0.03)
    assert mix_plan.exceptAll(plan_mix(doc_sizes.repartition(7), policy)).isEmpty()
    assert not any(
        keyword in mix_plan._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_rows_match_planned_copy_counts(odd):
    doc_sizes = with_conflicting_columns(odd, "target", "key", "rate").withColumn(
        "size", word_count()
    )
    mix_plan = plan_mix(doc_sizes, MIX_POLICY)
    assert_rows_equal(
        mix_plan.select("doc_id", "size", "source_size", "target"),
        reference_targets(EDGE_CASE_ROWS),
    )
    docs = with_conflicting_columns(odd, "size", "copies", "copy")
    mixed = mix_sources(docs, MIX_POLICY)
    assert mixed.dtypes == docs.dtypes
    expected = [
        (row.doc_id, "mine")
        for row in mix_plan.dropna(subset="doc_id").collect()
        for _ in range(row.copies)
    ]
    assert_rows_equal(
        mixed.dropna(subset="doc_id").select("doc_id", "copies"), expected
    )


def test_empty_input(empty):
    assert mix_sources(empty, MIX_POLICY).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixPolicy([1, -1])
