"""Test that results remain correct after task failures and executor loss."""

import pytest
from pyspark import TaskContext

from ledgerloom.graph import traversal
from ledgerloom.graph.components import transfer_components
from ledgerloom.locations import RAW_TOPIC
from ledgerloom.plans.scratch import save
from ledgerloom.queries import network
from ledgerloom.sources.history import read_history, write_history
from ledgerloom.sources.messages import decode_transactions, encode_transactions
from ledgerloom.streaming.fraud import FraudStream
from tests import brute_force
from tests.building import history, read_rows, make_suspicious_txn, make_transfer
from tests.comparing import assert_rows_equal

ROWS = [make_transfer(f"C{n}", f"C{n % 7}", step=n % 3) for n in range(40)] + [
    make_suspicious_txn()
] * 10


@pytest.fixture
def flaky(spark):
    """Return a DataFrame of `ROWS` whose tasks fail on their first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    history_df = history(spark, ROWS).coalesce(3)
    return history_df.mapInArrow(fail_first_attempt, history_df.schema)


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached partitions held by executors."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_task_retries_write_and_count_each_row_exactly_once(spark, at, flaky):
    topic = at.topic(RAW_TOPIC)
    materialized = save(flaky)
    assert materialized.count == topic.publish(encode_transactions(flaky)) == len(ROWS)
    write_history(flaky, at.history)
    for stored_df in (
        materialized.rows,
        decode_transactions(topic.read(spark)),
        read_history(spark, at.history),
    ):
        assert_rows_equal(stored_df, [row.values() for row in ROWS])


def test_task_retries_do_not_inflate_fraud_metrics(spark, at, flaky):
    job = FraudStream(spark, at)
    job.handle(job.transform(flaky), batch_id=0)
    assert_rows_equal(job.metrics.read(), [(0, 50, 10, 20.0)])
    assert job.result().count() == 10


def test_task_retries_do_not_change_connected_components(crowded, flaky):
    assert_rows_equal(transfer_components(flaky), brute_force.transfer_components(ROWS))


@pytest.mark.parametrize(
    "name", ["account_pagerank", "account_communities", "circular_flow_groups"]
)
def test_iterative_job_recovers_from_executor_loss(
    spark, crowded, unruly, monkeypatch, name
):
    def save_then_lose_executors(df, **metrics):
        materialized = save(df, **metrics)
        simulate_executor_loss(spark)
        return materialized

    monkeypatch.setattr(traversal, "save", save_then_lose_executors)
    assert_rows_equal(
        getattr(network, name)(spark, unruly),
        getattr(brute_force, name)(read_rows(unruly)),
    )
