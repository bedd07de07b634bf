"""Test batch job outputs, overwrite behavior, input validation and the CLI."""

import csv
import logging
from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.jobs import scoring
from ledgerloom.jobs.analyses import ANALYSES, run_analysis
from ledgerloom.jobs.archive import register_history
from ledgerloom.jobs.end_to_end import csv_to_reports
from ledgerloom.jobs.intake import publish_csv
from ledgerloom.jobs.reports import run_report
from ledgerloom.locations import VALUE_TABLE
from ledgerloom.operators.lifetime_value import clv_scores
from ledgerloom.operators.periods import EmptyHistoryError
from ledgerloom.sources.batch_log import RunningTotals
from ledgerloom.sources.history import write_history
from tests.building import to_csv_text, history, messages, make_suspicious_txn, txn
from tests.comparing import assert_rows_equal


def load(spark, at, rows):
    write_history(history(spark, rows), at.history, mode="overwrite")
    register_history(spark, at)


def test_rerun_fully_overwrites_previous_output(spark, at, caplog):
    caplog.set_level(logging.INFO, "ledgerloom")
    for step, sender in ((1, "C-old"), (200, "C-new")):
        load(spark, at, [txn(step, sender=sender)])
        scoring.score_risk(spark, at)
        scoring.score_lifetime_value(spark, at)
        run_report(spark, at, "customer_fraud")
        output_dfs = [
            spark.read.parquet(at.path(name))
            for name in ("risk_scores", "customer_fraud_summary")
        ]
        for df in (*output_dfs, spark.table(at.table(VALUE_TABLE))):
            assert_rows_equal(df.select("customerId"), [(sender,)])
        assert_rows_equal(
            spark.read.parquet(at.path("daily_summary")).select("step"), [(step,)]
        )
    assert "steps 33 to 200" in caplog.text


def test_jobs_fail_without_overwriting_output_when_all_steps_are_null(spark, at):
    jobs = {
        "risk_scores": lambda: scoring.score_risk(spark, at),
        "daily_summary": lambda: scoring.summarize_history(spark, at),
        "clv_scores": lambda: scoring.score_lifetime_value(spark, at),
        "compliance_summary": lambda: run_report(spark, at, "compliance"),
        "dormancy_report": lambda: run_report(spark, at, "dormancy"),
    }
    load(spark, at, [txn(None)])
    for name, job in jobs.items():
        previous_output = Path(at.path(name), "earlier result")
        previous_output.mkdir(parents=True)
        with pytest.raises(EmptyHistoryError):
            job()
        assert previous_output.exists()


def test_pipeline_fails_if_all_files_are_aborted(spark, at, tmp_path):
    (tmp_path / "export.csv").write_text("step\n1\n")
    with pytest.raises(EmptyHistoryError):
        csv_to_reports(spark, at, str(tmp_path / "export.csv"))


@pytest.mark.parametrize("command", ["register", "value"])
def test_cli_warns_about_in_memory_catalog(spark, at, caplog, command):
    load(spark, at, [txn()])
    cli.main(["--root", at.root, "--database", at.database, command])
    assert "Without --hive" in caplog.text


@pytest.mark.parametrize("mode", [None, "", "Compliance"])
def test_report_rejects_missing_or_unknown_mode(spark, at, mode):
    with pytest.raises(ValueError, match="mode"):
        run_report(spark, at, mode)
    with pytest.raises(SystemExit):
        cli.main(
            ["--root", at.root, "report", *([] if mode is None else ["--mode", mode])]
        )


@pytest.mark.parametrize("single_csv", [True, False])
def test_dormancy_export_matches_report_sorted_by_inactivity_descending(
    spark, at, single_csv
):
    last_steps = {'C "quoted", ': 20, "C2": 5, "C3": 90, "C1": 20}
    load(
        spark,
        at,
        [txn(step, sender=name) for name, step in last_steps.items()] * 5
        + [txn(200, sender="M1")],
    )
    report_df = run_report(spark, at, "dormancy", single_csv=single_csv)
    files = sorted(Path(at.path("dormancy_csv")).glob("*.csv"))
    assert len(files) == 1 or not single_csv
    exported_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [row["customerId"] for row in exported_rows] == [
        "C2",
        'C "quoted", ',
        "C1",
        "C3",
    ]
    assert_rows_equal(
        [row.values() for row in exported_rows],
        [map(str, row) for row in report_df.collect()],
    )


def test_backfill_overwrites_only_recomputed_steps(spark, at):
    load(spark, at, [txn(6, sender="C-old"), txn(30, sender="C-old")])
    scoring.backfill_risk(spark, at)
    load(spark, at, [txn(30, sender="C-new"), txn(54, sender="C-new")])
    stored_df = scoring.backfill_risk(spark, at).select("as_of_step", "customerId")
    assert_rows_equal(stored_df, [(6, "C-old"), (30, "C-new"), (54, "C-new")])


def test_clv_refresh_applies_messages_exactly_once_without_rereading_history(
    spark, at, monkeypatch
):
    def refresh_counts(batch_df):
        scores_df = scoring.refresh_lifetime_value(spark, at, batch_df)
        return scores_df.select(
            "customerId", "transaction_count", "distinct_transaction_types"
        )

    def crash(*_):
        raise OSError("stopped on purpose")

    load(spark, at, [txn()])
    day0_rows = [txn(type="DEBIT")] * 140
    day1_rows = [txn(), txn(sender="C2")]
    assert_rows_equal(
        refresh_counts(messages(spark, day1_rows, first_day=1)),
        [("C1", 2, 1), ("C2", 1, 1)],
    )
    monkeypatch.setattr(scoring, "read_history", crash)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(RunningTotals, "add", crash)
        refresh_counts(messages(spark, day0_rows, day1_rows))
    for _ in range(2):
        assert_rows_equal(
            refresh_counts(messages(spark, day0_rows, day1_rows)),
            [("C1", 142, 2), ("C2", 1, 1)],
        )
    assert_rows_equal(
        spark.table(at.table(VALUE_TABLE)),
        clv_scores(history(spark, [txn(), *day0_rows, *day1_rows])),
    )
    assert len(list(Path(at.path("clv_totals"), "snapshots").iterdir())) == 1


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_handles_single_transaction_with_null_fields(spark, at, name):
    write_history(history(spark, [txn(1, None, None, None, None)]), at.history)
    Path(at.profiles).mkdir()
    assert run_analysis(spark, at, name).count() <= 101


def test_cli_runs_end_to_end_from_csv_to_report(spark, at, tmp_path, capsys):
    export_path = tmp_path / "export.csv"
    policies_path = tmp_path / "policies.toml"
    export_path.write_text(
        to_csv_text([make_suspicious_txn(amount=50.0, sender="C-small"), txn()])
    )
    policies_path.write_text("fraud.min_amount = 10")
    location_args = [
        "--root",
        at.root,
        "--database",
        at.database,
        "--at",
        f"compliance_summary={tmp_path}/moved",
    ]
    commands = (
        f"publish {export_path}",
        "stream landing --backlog",
        "report --mode compliance",
        "analyze flag_fraud",
    )
    for command in commands:
        cli.main([*location_args, "--policies", str(policies_path), *command.split()])
    assert [row.type for row in spark.read.parquet(f"{tmp_path}/moved").collect()] == [
        "PAYMENT",
        "TRANSFER",
    ]
    assert "C-small" in capsys.readouterr().out


def test_max_messages_limit_is_opt_in():
    parse_args = cli.build_parser().parse_args
    assert parse_args("--root /site stream churn".split()).max_messages is None
    assert (
        parse_args("--root /site stream churn --max-messages".split()).max_messages
        == 500
    )
