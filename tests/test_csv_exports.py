"""Test CSV validation and ingestion."""

import csv
import os
from pathlib import Path

import pytest

from ledgerloom.jobs.archive import compact_history
from ledgerloom.jobs.intake import ingest_csv, publish_csv
from ledgerloom.locations import RAW_TOPIC
from ledgerloom.schema import FIELDS
from ledgerloom.session import using_settings
from ledgerloom.sources.csv_exports import validate_export_files
from ledgerloom.sources.messages import decode_transactions
from tests.building import to_csv_text, txn
from tests.comparing import assert_rows_equal


@pytest.fixture
def exports(tmp_path):
    def write_exports(**files: str) -> str:
        export_dir = tmp_path / "exports"
        export_dir.mkdir()
        for name, text in files.items():
            (export_dir / name).write_bytes(text.encode())
        return str(export_dir)

    return write_exports


def test_parsing_preserves_values_across_csv_formats(spark, exports):
    rows = [
        txn(type=" odd ", sender="", receiver='a, "quoted" 口座\\'),
        txn(amount=0.1 + 0.2, receiver='""'),
    ]
    padded_row = txn(
        " +7 ", amount=" 1.5E3", oldbalanceOrg=".5", newbalanceOrig="-2.", isFraud="001"
    )
    export_dir = exports(
        plain=to_csv_text(rows) + "\n\n",
        quoted=to_csv_text(rows, ["memo", *reversed(FIELDS)], csv.QUOTE_ALL),
        windows="﻿" + to_csv_text(rows).replace("\n", "\r\n"),
        spaced=to_csv_text([padded_row]).rstrip() + ",an extra cell",
        header_only=to_csv_text([]),
    )
    expected = rows * 3 + [
        txn(7, amount=1500.0, oldbalanceOrg=0.5, newbalanceOrig=-2.0, isFraud=1)
    ]
    assert_rows_equal(
        validate_export_files(spark, export_dir).transactions(),
        [row.values() for row in expected],
    )


def test_validation_reports_all_errors_and_rejects_only_invalid_files(
    spark, any_size, exports
):
    # Every file except the first is intentionally malformed.
    invalid_numbers = [
        ("step", "1.0"),
        ("step", 2**31),
        ("step", "٣"),
        ("amount", ""),
        ("amount", "1,000"),
    ]
    invalid_numbers += [
        ("amount", "1e999"),
        ("amount", "NaN"),
        ("amount", "1d"),
        ("isFraud", "1 1"),
    ]
    export_dir = exports(
        sound=to_csv_text([txn()]),
        numbers=to_csv_text(
            [txn(), *[txn() | {field: value} for field, value in invalid_numbers]]
        ),
        cut=to_csv_text([txn()]) + '1,"open,1,C1,1,1,M1,1,1,0,0\n \n',
        two_headers=to_csv_text([txn()]) + to_csv_text([]),
        misspelt=to_csv_text([txn(step="x")])
        .replace("amount", "Amount")
        .replace("isFraud", "fraud"),
    )
    validation = validate_export_files(spark, export_dir)
    expected = [
        ("numbers", line_no, "BAD_NUMBER", field)
        for line_no, (field, _) in enumerate(invalid_numbers, 3)
    ]
    expected += [("cut", 3, "SHORT_LINE", None), ("cut", 4, "SHORT_LINE", None)]
    expected += [
        ("two_headers", 3, "BAD_NUMBER", "step"),
        ("misspelt", 1, "MISSING_COLUMN", "amount"),
    ]
    assert_rows_equal(
        [
            (Path(row.file_id).name, *row[1:4])
            for row in validation.rejected_lines().collect()
        ],
        expected,
    )
    assert_rows_equal(validation.transactions(), [txn().values()])


def test_line_numbers_are_correct_across_input_splits(spark, exports):
    rows = [txn(step, receiver="M" * (step % 50)) for step in range(400)]
    rows_with_errors = [
        row | {"amount": "x"} if row["step"] % 97 == 0 else row for row in rows
    ]
    export_dir = exports(
        sound=to_csv_text(rows, FIELDS[::-1]), faulty=to_csv_text(rows_with_errors)
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        validation = validate_export_files(spark, export_dir)
    assert_rows_equal(
        validation.rejected_lines().select("line_no"),
        [(step + 2,) for step in range(0, 400, 97)],
    )
    assert_rows_equal(validation.transactions(), [row.values() for row in rows])


def test_ingest_partitions_by_step_and_reports_aborted_files(
    spark, at, exports, caplog
):
    export_dir = exports(
        sound=to_csv_text([txn(1), txn(2), txn(2)]),
        faulty=to_csv_text([txn(3), txn(3, amount="?")]),
    )
    assert_rows_equal(
        ingest_csv(spark, at, export_dir).select("step"), [(1,), (2,), (2,)]
    )
    assert sorted(path.name for path in Path(at.history).glob("step=*")) == [
        "step=1",
        "step=2",
    ]
    assert "faulty: BAD_NUMBER in line 3, field amount" in caplog.text
    assert_rows_equal(
        spark.read.parquet(at.path("aborted_files")).drop("file_id"),
        [(1, 3, "BAD_NUMBER", "amount")],
    )
    assert (
        spark.read.parquet(at.path("rejected_lines"))
        .first()
        .line.startswith("3,PAYMENT,?,")
    )


def test_ingest_loads_each_line_exactly_once_across_compaction(spark, at, exports):
    export_dir = Path(
        exports(
            first=to_csv_text([txn(1), txn(1)]),
            second=to_csv_text([txn(1), txn(2, amount="?")]),
        )
    )
    ingest_csv(spark, at, str(export_dir))
    compact_history(spark, at, rows_per_file=1)
    (export_dir / "first").write_text(to_csv_text([txn(1), txn(1), txn(3)]))
    (export_dir / "second").write_text(to_csv_text([txn(1), txn(2)]))
    for _ in range(2):
        assert_rows_equal(
            ingest_csv(spark, at, str(export_dir)).groupBy("step").count(),
            [(1, 3), (2, 1), (3, 1)],
        )


def test_ingest_skips_loaded_file_with_unchanged_size_and_mtime(spark, at, exports):
    export_dir = Path(exports(loaded=to_csv_text([txn(1)]), faulty="step\n1\n"))
    ingest_csv(spark, at, str(export_dir))
    original_stat = (export_dir / "loaded").stat()
    (export_dir / "loaded").write_text(to_csv_text([txn(2)]))
    os.utime(
        export_dir / "loaded", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert_rows_equal(ingest_csv(spark, at, str(export_dir)).select("step"), [(1,)])
    assert spark.read.parquet(at.path("aborted_files")).count() == 1


def test_publish_returns_sent_message_count(spark, at, exports):
    assert (
        publish_csv(
            spark, at, exports(sound=to_csv_text([txn()] * 3), faulty="step\n1\n")
        )
        == 3
    )
    assert_rows_equal(
        decode_transactions(at.topic(RAW_TOPIC).read(spark), ["key"]),
        [(None, *txn().values())] * 3,
    )
