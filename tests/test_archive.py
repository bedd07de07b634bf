"""Test transaction history storage: directory layouts, catalog registration, merging and compaction."""

import shutil
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.jobs import archive
from ledgerloom.schema import FIELDS, TRANSACTION_SCHEMA
from ledgerloom.session import run_concurrently
from ledgerloom.sources.history import read_history, write_history
from ledgerloom.storage import Folder, OwnedFolder
from tests.building import history, messages, txn
from tests.comparing import assert_rows_equal

ROWS = [txn(-1), txn(2, sender=""), txn(2, sender=""), txn(None), dict.fromkeys(FIELDS)]


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).glob("step=*/*.parquet"))


def test_read_history_preserves_step_column_in_every_layout(spark, tmp_path):
    history_df = history(spark, ROWS)
    write_history(history_df, f"{tmp_path}/mixed/topic")
    history_df.write.parquet(f"{tmp_path}/mixed/nested/a/b")
    history_df.write.parquet(f"{tmp_path}/mixed/nested/c")
    for folder, copies in (("mixed/topic", 1), ("mixed/nested", 2), ("mixed", 3)):
        stored_df = read_history(spark, f"{tmp_path}/{folder}")
        assert stored_df.schema == TRANSACTION_SCHEMA
        assert_rows_equal(stored_df, [row.values() for row in ROWS * copies])


def test_append_does_not_commit_temporary_files_from_killed_run(spark, at):
    write_history(history(spark, [txn(1)]), at.history)
    shutil.copytree(
        f"{at.history}/step=1",
        f"{at.history}/_temporary/0/task_202501010000_0001_m_000000/step=7",
    )
    write_history(history(spark, [txn(2)]), at.history, mode="append")
    assert_rows_equal(read_history(spark, at.history).select("step"), [(1,), (2,)])


@pytest.mark.parametrize("mounted", [True, False])
def test_concurrent_appends_write_all_rows(spark, at, bank, monkeypatch, mounted):
    def append_after(delay_seconds):
        time.sleep(delay_seconds)
        write_history(history_df, at.history, mode="append")

    monkeypatch.setattr(Folder, "is_mounted", lambda _: mounted)
    history_df = read_history(spark, f"{bank}/txn_history.parquet").filter("step < 300")
    run_concurrently(
        spark,
        lambda: append_after(0),
        lambda: append_after(0),
        lambda: append_after(0.5),
    )
    assert_rows_equal(read_history(spark, at.history), history_df.collect() * 3)
    assert not list(Path(at.history).glob("_*"))


def test_history_table_includes_partitions_added_after_registration(spark, at):
    write_history(history(spark, ROWS[:2]), at.history)
    archive.register_history(spark, at)
    assert archive.read_history_table(spark, at).count() == 2
    write_history(history(spark, ROWS[2:]), at.history, mode="append")
    assert_rows_equal(
        archive.read_history_table(spark, at), [row.values() for row in ROWS]
    )
    archive.register_history(spark, at)
    assert archive.read_history_table(spark, at).count() == len(ROWS)


def test_history_table_reads_nested_directories_recursively(spark, at):
    for folder in ("a", "b/c"):
        history(spark, ROWS).write.parquet(f"{at.history}/{folder}")
        archive.register_history(spark, at)
    assert_rows_equal(
        archive.read_history_table(spark, at), [row.values() for row in ROWS * 2]
    )


def test_nested_step_partitions_require_compaction_before_registration(spark, at):
    write_history(history(spark, ROWS), f"{at.history}/topic")
    history(spark, ROWS).write.parquet(f"{at.history}/a/b")
    with pytest.raises(ValueError, match="compact it first"):
        archive.register_history(spark, at)
    archive.compact_history(spark, at)
    archive.register_history(spark, at)
    assert_rows_equal(
        archive.read_history_table(spark, at), [row.values() for row in ROWS * 2]
    )


def test_registration_fails_if_table_exists_at_another_location(spark, at):
    for folder in (at.history, at.path("it's elsewhere")):
        write_history(history(spark, ROWS[:1]), folder)
    archive.register_history(
        spark, replace(at, overrides={"history": at.path("it's elsewhere")})
    )
    with pytest.raises(ValueError, match="already exists"):
        archive.register_history(spark, at)


def test_merge_inserts_missing_transactions_once_and_preserves_existing_files(
    spark, at
):
    write_history(history(spark, ROWS), at.history)
    files_before = list_parquet_files(at.history)
    new_rows = [txn(2, sender=None), txn(9)]
    replayed_df = messages(spark, [*ROWS, *new_rows, *new_rows, b"junk"])

    metrics_df = archive.merge_messages(spark, at, replayed_df).drop("total_amount")
    assert_rows_equal(
        metrics_df, [(-1, 1, 0, 1), (2, 2, 1, 3), (9, 0, 1, 1), (None, 2, 0, 2)]
    )
    files_after = list_parquet_files(at.history)
    assert files_before < files_after and {
        path.parent.name for path in files_after - files_before
    } == {"step=2", "step=9"}

    assert (
        archive.merge_messages(spark, at, replayed_df)
        .filter("rows_inserted > 0")
        .isEmpty()
    )
    assert list_parquet_files(at.history) == files_after


def test_merge_can_be_retried_after_partial_write(spark, at):
    new_rows = [txn(8), txn(9)]
    write_history(history(spark, ROWS + new_rows[:1]), at.history)
    archive.merge_messages(spark, at, messages(spark, new_rows))
    assert_rows_equal(
        read_history(spark, at.history), [row.values() for row in ROWS + new_rows]
    )


@pytest.fixture
def fragmented(spark, at):
    """Build a history table from three appends and return its rows. One partition holds 33 identical rows."""
    for _ in range(3):
        write_history(history(spark, ROWS + [txn(5)] * 11), at.history, mode="append")
    archive.register_history(spark, at)
    return read_history(spark, at.history).collect()


def test_compaction_minimizes_file_count_and_skips_compacted_partitions(
    spark, any_size, at, fragmented
):
    write_history(history(spark, [txn(7)]), at.history, mode="append")
    [compacted_file] = Path(at.history).glob("step=7/*.parquet")
    metrics_df = archive.compact_history(spark, at, rows_per_file=6)
    expected = [
        (-1, 3, 300.0, 3, 1),
        (2, 6, 600.0, 3, 1),
        (5, 33, 3300.0, 3, 6),
        (None, 6, 300.0, 3, 1),
    ]
    assert_rows_equal(metrics_df, [*expected, (7, 1, 100.0, 1, 1)])
    files = list_parquet_files(at.history)
    assert (
        Counter(pq.read_metadata(file).num_rows for file in files) == {6: 7, 3: 2, 1: 1}
        and compacted_file in files
    )
    archive.compact_history(spark, at, rows_per_file=6)
    assert list_parquet_files(at.history) == files

    write_history(history(spark, [txn(5, sender="C-later")]), at.history, mode="append")
    for stored_df in (
        archive.read_history_table(spark, at),
        read_history(spark, at.history),
    ):
        assert_rows_equal(
            stored_df, [*fragmented, txn(7).values(), txn(5, sender="C-later").values()]
        )


@pytest.mark.parametrize("moves", [0, 1, 3, 14])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, at, fragmented, monkeypatch, moves
):
    def rename_or_fail(folder, target):
        if next(allowed_renames, None) is None:
            raise OSError("stopped on purpose")
        original_rename(folder, target)

    original_rename = Folder.rename
    allowed_renames = iter(range(moves))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Folder, "rename", rename_or_fail)
        archive.compact_history(spark, at, rows_per_file=6)
    assert_rows_equal(archive.read_history_table(spark, at), fragmented)
    archive.compact_history(spark, at, rows_per_file=6)
    assert len(list_parquet_files(at.history)) == 9
    assert_rows_equal(read_history(spark, at.history), fragmented)


def test_compaction_preserves_concurrent_appends_and_rejects_conflicting_compaction(
    spark, at, fragmented, monkeypatch
):
    def compact_with_hook(after_rewrite):
        def rewrite_then_run_hook(*args):
            monkeypatch.undo()
            archive._rewrite(*args)
            after_rewrite()

        monkeypatch.setattr(archive, "_rewrite", rewrite_then_run_hook)
        archive.compact_history(spark, at)

    with pytest.raises(FileExistsError):
        compact_with_hook(
            lambda: compact_with_hook(
                lambda: write_history(
                    history(spark, [txn(2)]), at.history, mode="append"
                )
            )
        )
    assert_rows_equal(read_history(spark, at.history), [*fragmented, txn(2).values()])


def test_compaction_is_not_committed_if_rows_are_lost(
    spark, at, fragmented, monkeypatch
):
    original_join = archive.lookup_join
    files_before = list_parquet_files(at.history)
    monkeypatch.setattr(
        archive, "lookup_join", lambda *args: original_join(*args).filter("step <> 2")
    )
    with pytest.raises(archive.CompactionError, match="2 steps"):
        archive.compact_history(spark, at)
    assert list_parquet_files(at.history) == files_before
    assert_rows_equal(archive.read_history_table(spark, at), fragmented)


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
