"""Tests for scoped Spark settings and concurrent jobs in a shared session."""

import threading

import pytest

from ledgerloom.session import run_concurrently, using_settings

CONFIG_KEY = "spark.ledgerloom.example"


def test_overlapping_contexts_restore_setting_regardless_of_exit_order(spark):
    first, second = (
        using_settings(spark, {CONFIG_KEY: value}) for value in ("first", "second")
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "second"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_invalid_setting_leaves_other_settings_unchanged(spark):
    with pytest.raises(Exception, match="many"):
        with using_settings(
            spark, {CONFIG_KEY: "changed", "spark.sql.shuffle.partitions": "many"}
        ):
            pass
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_jobs_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
