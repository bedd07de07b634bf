"""Test sketch-based estimates against exact counts."""

from collections import Counter, defaultdict

import pytest
from ledgerloom.queries import reports
from tests.building import read_rows


@pytest.fixture(params=["generated", "unruly"])
def data_dir(request, data_root, unruly):
    return f"{data_root}/sf0.1" if request.param == "generated" else unruly


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    senders_by_day = defaultdict(list)
    for row in read_rows(data_dir):
        if None not in (row["step"], row["nameOrig"]):
            senders_by_day[row["step"] // 24].append(row["nameOrig"])
    estimates = reports.approx_active_accounts(spark, data_dir).collect()
    assert {row.day_no: row.transaction_count for row in estimates} == {
        day: len(senders) for day, senders in senders_by_day.items()
    }
    for estimate in estimates:
        weekly_senders = {
            sender
            for days_ago in range(7)
            for sender in senders_by_day[estimate.day_no - days_ago]
        }
        assert estimate.daily_accounts == pytest.approx(
            len(set(senders_by_day[estimate.day_no])), rel=0.05
        )
        assert estimate.weekly_accounts == pytest.approx(len(weekly_senders), rel=0.05)


def assert_heavy_hitters(actual_df, exact_counts):
    total = exact_counts.total()
    estimates = {row.nameDest: row for row in actual_df.collect()}
    assert estimates.keys() >= {
        receiver for receiver, count in exact_counts.items() if count >= total / 1000
    }
    for receiver, row in estimates.items():
        assert row.total_count == total
        assert (
            abs(row.estimated_count - exact_counts[receiver])
            <= total / 2000
            <= exact_counts[receiver]
        )


def test_approx_heavy_receivers_finds_all_heavy_hitters(spark, data_dir):
    exact_counts = Counter(
        row["nameDest"] for row in read_rows(data_dir) if row["nameDest"] is not None
    )
    assert_heavy_hitters(reports.approx_heavy_receivers(spark, data_dir), exact_counts)
