import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    replace_words,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_pieces

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    bodies = [generate_text(seed, 1500) for seed in range(12)]
    rows = [
        (doc_id, f"{body}\nPage {doc_id} of 12", "en", "abc"[doc_id % 3])
        for doc_id, body in enumerate(bodies)
    ]
    rows += [
        (20, "too short"),
        (21, "spam " * 100),
        (22, rows[3][1]),
        (23, replace_words(bodies[4], 0)),
    ]
    docs = make_docs_df(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    work_dir = tmp_path / "work"
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs, data_dir):
        return docs.selectExpr("string(raise_error('the cluster went away')) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (STAGE_NAMES[2], failing_stage)]
    )
    with pytest.raises(Exception, match="went away"):
        corpus_pipeline.run(spark, str(tmp_path), str(work_dir))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(STAGE_NAMES[0], failing_stage), (STAGE_NAMES[1], failing_stage), *stages[2:]],
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(work_dir))

    filtered, cleaned, deduplicated, mixed = tables = [
        spark.read.parquet(str(work_dir / name)) for name in STAGE_NAMES[:4]
    ]
    assert all(table.dtypes == docs.dtypes for table in tables)
    assert_rows_equal(filtered, docs.filter("doc_id NOT IN (20, 21)"))
    expected_docs = [
        (doc_id, text, len(text))
        for doc_id, text in enumerate([rows[0][1], *bodies[1:]])
    ]
    assert_rows_equal(deduplicated.select("doc_id", "text", "n_chars"), expected_docs)
    assert (
        cleaned.count() == 14
        and mixed.filter("source = 'a'").count() == 8
        and mixed.subtract(deduplicated).isEmpty()
    )
    assert_rows_equal(
        [row[:5] for row in pieces.collect()], reference_pieces(mixed.collect())
    )

    report = corpus_pipeline.compute_stage_attrition(
        spark, str(tmp_path), str(work_dir)
    ).filter("source = 'b'")
    before, after = (
        sum(map(len, texts))
        for texts in ([row[1] for row in rows[1:12:3]], bodies[1::3])
    )
    expected = [
        ("input", 4, before),
        (STAGE_NAMES[0], 4, before),
        (STAGE_NAMES[1], 4, after),
        (STAGE_NAMES[2], 4, after),
    ]
    assert_rows_equal(
        report.filter("stage_no < 4").select("stage", "documents", "characters"),
        expected,
    )


def test_rejects_work_dir_created_for_different_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    first_dir, second_dir, work_dir = (
        str(tmp_path / name) for name in ("first", "second", "work")
    )
    for data_dir in (first_dir, second_dir):
        make_docs_df(spark, [(1, "some words")]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    assert corpus_pipeline.run(spark, first_dir, work_dir).count() == 1
    make_docs_df(spark, [(2, "more words")]).write.parquet(
        f"{first_dir}/documents.parquet", mode="append"
    )
    for data_dir in (first_dir, second_dir):
        with pytest.raises(ValueError, match="Use a new folder"):
            corpus_pipeline.run(spark, data_dir, work_dir)


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, odd, empty, name
):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(
        odd.selectExpr("*", "bigint(NULL) AS n_chars"),
        "kept",
        "dropped_lines",
        "rank",
        "size",
        "ids",
    )
    result = stage_fn(spark, docs, "unused")
    assert result.collect() and (
        name == STAGE_NAMES[-1] or result.dtypes == docs.dtypes
    )
    assert stage_fn(spark, empty, "unused").collect() == []
