"""Test the published dashboards and warehouse: versioning, stable keys and interrupted runs."""

from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.jobs import dashboards
from ledgerloom.jobs.dashboards import TABLES, Edition, topic_to_dashboards
from ledgerloom.operators.periods import EmptyHistoryError
from ledgerloom.sources.history import write_history
from tests.building import history, messages, txn
from tests.comparing import fetch


def crash(*_):
    raise OSError("stopped on purpose")


def test_readers_see_previous_edition_until_run_completes(spark, at, monkeypatch):
    write_history(history(spark, [txn(1)]), at.history)
    Path(at.profiles).mkdir()
    cli.main(["--root", at.root, "dashboards"])
    first_edition = Edition.latest(spark, at)
    new_messages_df = messages(spark, [txn(2, sender="C2")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(dashboards, "account_degrees", crash)
        topic_to_dashboards(spark, at, new_messages_df)
    assert Edition.latest(spark, at) == first_edition

    totals = {
        row.output_name: row[1:]
        for row in topic_to_dashboards(spark, at, new_messages_df).collect()
    }
    assert totals.keys() == {"history", *TABLES} and totals["history"] == (2, 200.0, 2)
    assert [
        edition.table("account_edges").count()
        for edition in (first_edition, Edition.latest(spark, at))
    ] == [1, 2]


def test_dashboards_are_not_published_when_all_steps_are_null(spark, at):
    write_history(history(spark, [txn(None)]), at.history)
    Path(at.profiles).mkdir()
    with pytest.raises(EmptyHistoryError):
        topic_to_dashboards(spark, at, messages(spark, [txn(None)]))
    with pytest.raises(FileNotFoundError):
        Edition.latest(spark, at)
