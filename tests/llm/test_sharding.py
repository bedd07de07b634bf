import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from ledgerloom.llm import queries
from ledgerloom.llm.sharding import Permutation, assign_shards, write_shards
from ledgerloom.session import using_settings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_from_texts,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(st.integers(0, 3000), st.integers(0, 2**40))
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = Permutation(size, seed)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert np.array_equal(np.sort(positions), row_numbers)
    assert np.array_equal(permutation.row_numbers(positions), row_numbers)


def test_permutation_decorrelates_adjacent_rows_and_depends_on_seed():
    row_numbers = np.arange(100_000)
    first, second = (
        Permutation(len(row_numbers), seed).positions(row_numbers) for seed in (0, 1)
    )
    assert all(
        abs(np.corrcoef(first, other)[0, 1]) < 0.02
        for other in (row_numbers, second, np.roll(first, 1))
    )


def test_permutation_supports_large_sizes_and_rejects_out_of_range_rows():
    permutation = Permutation(5 * 10**12)
    row_numbers = np.array([0, 5 * 10**12 - 1])
    assert np.array_equal(
        permutation.row_numbers(permutation.positions(row_numbers)), row_numbers
    )
    with pytest.raises(ValueError):
        permutation.positions(row_numbers + 1)


def test_corpus_shard_assignments_match_permutation(spark, corpus_dir, corpus_rows):
    positions = (
        Permutation(len(corpus_rows)).positions(np.arange(len(corpus_rows))).tolist()
    )
    expected = [
        (
            doc_id,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "rows",
            position % 40,
            position // 40,
            None,
        )
        for (doc_id, text, *_), position in zip(corpus_rows, positions)
    ]
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(queries.shuffled_shards(spark, corpus_dir), expected)


def test_reported_assignments_match_written_shards(
    spark, corpus_dir, corpus_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_path", lambda _, label: str(tmp_path / label))
    reported = queries.shuffled_shards(spark, corpus_dir).select(
        "doc_id", "text_crc32", "shard", "slot"
    )
    stored = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_rows_equal([row[:4] for row in stored], corpus_rows)
    assert_rows_equal(
        reported,
        [
            (row.doc_id, zlib.crc32(row.text.encode()), row.shard, row.slot)
            for row in stored
        ],
    )


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(odd):
    docs = with_conflicting_columns(odd, "SLOT", "row_no", "position", "hash")
    assigned = assign_shards(docs, 4)
    assert_rows_equal(
        assigned.select("shard", "slot"),
        [(i % 4, i // 4) for i in range(len(EDGE_CASE_ROWS))],
    )
    assert_rows_equal(
        assigned.select(*odd.columns, "position"),
        [(*row, "mine") for row in EDGE_CASE_ROWS],
    )
    columns = ["doc_id", "text", "shard", "slot"]
    assert_rows_equal(
        assign_shards(docs.repartition(5), 4).select(columns), assigned.select(columns)
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    docs = spark.range(1000, numPartitions=8).selectExpr("7L AS doc_id")
    assert set(
        Counter(row.shard for row in assign_shards(docs, 3).collect()).values()
    ) == {333, 334}


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_docs_from_texts(spark, ["text"] * 300), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_shards_are_written_in_batches_and_committed_atomically(
    spark, tmp_path, monkeypatch
):
    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        progress.append((spark.read.parquet(path).count(), target.exists()))

    assigned = assign_shards(make_docs_from_texts(spark, ["text"] * 60), 6)
    target = tmp_path / "shards"
    progress = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    write_shards(assigned, f"{target}/")
    assert progress == [(20, False), (40, False), (60, False)]
    with pytest.raises(FileExistsError):
        write_shards(assigned, str(target))
    assert list(tmp_path.iterdir()) == [target]
    assert_rows_equal(
        spark.read.parquet(str(target)).select(*assigned.columns), assigned
    )


def test_empty_input(empty):
    assert assign_shards(empty, 4).collect() == []
