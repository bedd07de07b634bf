"""Streaming behaviour not visible in final results: crash recovery, replays, late data, state and triggers."""

import json
import logging
import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from ledgerloom.jobs.archive import merge_messages
from ledgerloom.locations import CHURN_TOPIC, FRAUD_TOPIC, RAW_TOPIC
from ledgerloom.operators.compliance import daily_summary, merge_summaries
from ledgerloom.sources.batch_log import RunningTotals
from ledgerloom.sources.history import write_history
from ledgerloom.sources.messages import encode_transactions
from ledgerloom.sources.topics import has_checkpoint_offsets
from ledgerloom.streaming.cases import FraudCaseStream
from ledgerloom.streaming.churn import ChurnStream, ChurnVerdictStream
from ledgerloom.streaming.dormancy import DormancyStream
from ledgerloom.streaming.fraud import EnrichedFraudStream, FraudStream
from ledgerloom.streaming.landing import LandingStream
from ledgerloom.streaming.mules import MuleStream
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.resends import UniqueTransactionStream
from ledgerloom.streaming.totals import EdgeStream, RiskStream, SummaryStream
from tests.building import history, messages, make_suspicious_txn, make_transfer, txn
from tests.comparing import assert_rows_equal, fetch


def publish(spark, locations, rows):
    locations.topic(RAW_TOPIC).publish(encode_transactions(history(spark, rows)))


def with_start_hour(alerts_df):
    return alerts_df.withColumn(
        "hour", (unix_seconds("window_start") / 3600).cast("int")
    )


def inject_crash_before_commit(job, crashing_batch, done=lambda batch_df: batch_df):
    """Fail the job on `crashing_batch`, after it processes the rows selected by `done` but before Spark commits."""
    original_handle = job.handle

    def handle_and_crash(batch_df, batch_id):
        if batch_id != crashing_batch:
            return original_handle(batch_df, batch_id)
        original_handle(done(batch_df), batch_id)
        raise OSError("stopped on purpose")

    job.handle = handle_and_crash
    return pytest.raises(StreamingQueryException, match="stopped on purpose")


@pytest.mark.parametrize(
    "kind",
    [
        LandingStream,
        EnrichedFraudStream,
        ChurnStream,
        SummaryStream,
        EdgeStream,
        RiskStream,
        DormancyStream,
    ]
    + [UniqueTransactionStream, MuleStream, FraudCaseStream],
)
def test_batch_replay_after_crash_is_idempotent(spark, at, kind):
    daily_batches = [
        [make_suspicious_txn(step=80), txn(80, "CASH_OUT", sender="C3")],
        [
            make_suspicious_txn(step=130),
            txn(130, "CASH_OUT", 5.0, "C2"),
            txn(99, "CASH_OUT", 250_000.0, "M1"),
        ],
    ]
    baseline_locations, crash_locations = (
        replace(at, root=at.path(name)) for name in ("unbroken", "broken")
    )
    for locations in (baseline_locations, crash_locations):
        write_history(
            history(spark, [txn(1, sender="C2"), txn(1, sender="C4")] * 5),
            locations.history,
        )
        Path(locations.profiles).mkdir()
    replay(messages(spark, *daily_batches), kind(spark, baseline_locations))

    job = kind(spark, crash_locations)
    with inject_crash_before_commit(job, crashing_batch=1):
        replay(messages(spark, *daily_batches), job)
    kind(spark, crash_locations).start_backlog().awaitTermination()

    expected = kind(spark, baseline_locations).result().collect()
    assert expected
    assert_rows_equal(kind(spark, crash_locations).result(), expected)


def test_landing_recovers_partially_written_batch_without_duplicates(spark, at):
    rows = [txn(1), txn(1), txn(2), txn(None), txn(None)]
    job = LandingStream(spark, at)
    with inject_crash_before_commit(
        job,
        crashing_batch=1,
        done=lambda batch_df: batch_df.filter("msg_partition = 0"),
    ):
        replay(messages(spark, rows, rows), job)
    LandingStream(spark, at).start_backlog().awaitTermination()
    assert_rows_equal(job.result(), [row.values() for row in rows * 2])


def test_landing_limits_rows_per_file_and_shares_history_with_other_writers(spark, at):
    write_history(history(spark, [txn(1)]), at.history)
    publish(spark, at, [txn(2)] * 10_001)
    job = LandingStream(spark, at)
    job.start_backlog().awaitTermination()
    merge_messages(spark, at, messages(spark, [txn(2), txn(3)]))
    assert_rows_equal(
        job.result().groupBy("step").count(), [(1, 1), (2, 10_001), (3, 1)]
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(at.history).glob("*/*.parquet")
        )
        == 10_000
    )


def test_fraud_metrics_count_malformed_messages_and_are_idempotent_on_replay(spark, at):
    # The second message is deliberately not JSON, and the third lacks its envelope.
    daily_batches = [
        [
            make_suspicious_txn(),
            b"junk",
            json.dumps(make_suspicious_txn()).encode(),
            None,
        ],
        [make_suspicious_txn(sender=None)],
    ]
    job = FraudStream(spark, at)
    with inject_crash_before_commit(job, crashing_batch=1):
        replay(messages(spark, *daily_batches), job)
    FraudStream(spark, at).start_backlog().awaitTermination()
    assert_rows_equal(job.metrics.read(), [(0, 4, 1, 25.0), (1, 1, 1, 100.0)])
    assert_rows_equal(job.result().select("alert_key"), [("C1",), (None,), (None,)])


def test_running_fraud_stream_publishes_only_alerts_and_logs_only_non_empty_batches(
    spark, at
):
    job = FraudStream(spark, at)
    query = job.start(interval="50 milliseconds")
    try:
        for rows in ([], [txn()]):
            publish(spark, at, rows)
            query.processAllAvailable()
        assert not Path(at.topic(FRAUD_TOPIC).path).exists()
        publish(spark, at, [make_suspicious_txn()])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.metrics.read().drop("batch_id"), [(1, 0, 0.0), (1, 1, 100.0)])
    assert_rows_equal(job.result(), [("C1", *make_suspicious_txn().values())])


def test_batch_without_messages_or_alerts_writes_no_output(spark, at):
    fraud_job = FraudStream(spark, at)
    churn_job = ChurnStream(spark, at)
    messages(spark).write.parquet(at.topic(RAW_TOPIC).path)
    fraud_job.catch_up()
    assert has_checkpoint_offsets(spark, fraud_job.checkpoint) and not list(
        Path(fraud_job.path).iterdir()
    )
    publish(spark, at, [txn()])
    assert churn_job.catch_up().isEmpty() and not list(Path(churn_job.path).iterdir())
    assert sorted(path.name for path in Path(at.path("topics")).iterdir()) == [
        FRAUD_TOPIC,
        RAW_TOPIC,
    ]


def test_max_messages_splits_file_into_batches_and_rejects_uncapped_checkpoint(
    spark, at
):
    publish(spark, at, [txn()] * 5)
    job = FraudStream(spark, at)
    job.start_backlog(max_messages=2).awaitTermination()
    publish(spark, at, [txn()] * 3)
    job.start_backlog().awaitTermination()
    assert_rows_equal(
        job.metrics.read().select("batch_id", "total_count"), enumerate([2, 2, 1, 3])
    )
    LandingStream(spark, at).catch_up()
    with pytest.raises(ValueError, match="without a cap"):
        LandingStream(spark, at).start_backlog(max_messages=2)


@pytest.mark.parametrize(
    ("kind", "milliseconds"), [(FraudStream, 10_000), (ChurnStream, 30_000)]
)
def test_default_trigger_intervals(spark, at, kind, milliseconds):
    query = kind(spark, at).start()
    query.stop()
    assert query._jsq.streamingQuery().trigger().intervalMs() == milliseconds


def test_existing_batch_log_rejects_different_checkpoint(spark, at):
    replay(messages(spark, [txn()]), FraudStream(spark, at))
    with pytest.raises(RuntimeError, match="does not know"):
        FraudStream(
            spark, replace(at, overrides={"checkpoints": at.path("fresh")})
        ).start_backlog()


def test_replay_rejects_kafka_brokers(spark, at):
    with pytest.raises(ValueError, match="brokers"):
        replay(
            messages(spark, [txn()]),
            FraudStream(spark, replace(at, brokers="broker:9092")),
        )


def test_churn_starts_at_latest_offset_and_resumes_from_it_on_restart(spark, at):
    publish(spark, at, [txn(type="CASH_OUT", sender="C-before")])
    query = ChurnStream(spark, at).start(interval="50 milliseconds", state_partitions=1)
    query.processAllAvailable()
    query.stop()
    publish(spark, at, [txn(type="CASH_OUT", sender="C-after")])
    job = ChurnStream(spark, at)
    job.start_backlog().awaitTermination()
    assert_rows_equal(job.result().select("customerId"), [("C-after",)] * 2)
    assert len(job.alerts.batch_ids()) == 1


def test_provisional_churn_alert_is_logged_but_excluded_from_final_results(spark, at):
    messages_df = messages(
        spark, [txn(13, "CASH_OUT")], [txn(14), txn(100, sender="C2")]
    )
    provisional_job = ChurnStream(spark, at)
    final_job = ChurnVerdictStream(spark, replace(at, root=at.path("final")))
    replay(messages_df, provisional_job)
    replay(messages_df, final_job)
    logged_df = with_start_hour(provisional_job.result()).select("batch_date", "hour")
    assert_rows_equal(logged_df, [(date(2025, 1, 1), 0), (date(2025, 1, 1), 12)])
    assert final_job.result().isEmpty()
    published = at.topic(CHURN_TOPIC).read(spark).orderBy("value").collect()
    assert [message.key for message in published] == [None, None]
    assert json.loads(published[0].value) == {
        "customerId": "C1",
        "window_start": "1970-01-01T00:00:00.000Z",
        "window_end": "1970-01-02T00:00:00.000Z",
        "signals": "LOW_FREQUENCY, CASH_OUT_ONLY",
        "signal_count": 2,
    }


def test_watermark_closes_window_and_evicts_state_one_hour_after_window_end(spark, at):
    on_time_txn, late_txn = (
        txn(13, "CASH_OUT", sender=name) for name in ("C-in-time", "C-late")
    )
    publish(spark, at, [txn(24), txn(None), txn(25), on_time_txn, late_txn])
    job = ChurnStream(spark, at)
    query = job.start_backlog(max_messages=2, state_partitions=1)
    query.awaitTermination()
    alerts_df = with_start_hour(job.result()).select("customerId", "hour")
    assert_rows_equal(alerts_df, [("C-in-time", 0), ("C-in-time", 12), ("C-late", 12)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4


def test_state_is_stored_on_disk_and_dropped_late_rows_are_logged(spark, at, caplog):
    caplog.set_level(logging.INFO, "ledgerloom")
    job = ChurnStream(spark, at)
    for step in (100, 13):
        publish(spark, at, [txn(step)])
        job.catch_up()
    assert list(Path(job.checkpoint).glob("state/**/*.changelog"))
    assert (
        "Batch 0: 1 messages" in caplog.text
        and "Batch 1: dropped 2 updates" in caplog.text
    )


def test_late_alert_merges_two_open_cases_and_each_case_is_logged_once(spark, at):
    daily_batches = [
        [
            make_suspicious_txn(step=-20),
            make_suspicious_txn(step=10),
            make_suspicious_txn(step=10, sender=None),
            txn(5000),
        ],
        [
            make_suspicious_txn(step=4, isFraud=1),
            make_suspicious_txn(step=35),
            make_suspicious_txn(step=None),
        ],
        [make_suspicious_txn(step=58, sender="C-clock")],
        [make_suspicious_txn(step=5), make_suspicious_txn(step=83, sender="C-clock")],
    ]
    job = FraudCaseStream(spark, at)
    replay(messages(spark, *daily_batches), job)
    expected = [
        ("C1", -20, 10, 3, 1),
        (None, 10, 10, 1, 0),
        ("C1", 35, 35, 1, 0),
        ("C1", 5, 5, 1, 0),
    ]
    assert_rows_equal(job.result().drop("total_amount"), expected)


def test_normal_transactions_close_case_and_outlier_step_has_no_lasting_effect(
    spark, at
):
    job = FraudCaseStream(spark, at)
    replay(
        messages(
            spark,
            [txn(10**9)],
            [make_suspicious_txn(step=9)],
            [None],
            [make_suspicious_txn(step=10), txn(57)],
        ),
        job,
    )
    assert job.result().isEmpty()
    replay(messages(spark, [txn(58)], first_day=4), job)
    assert_rows_equal(job.result(), [("C1", 9, 10, 2, 500_000.0, 0)])


def test_duplicates_are_dropped_regardless_of_lateness(spark, at):
    job = UniqueTransactionStream(spark, at)
    original = txn(amount=0.0, sender=None)
    outlier = txn(10**6)
    late = txn(-5)
    replay(
        messages(
            spark,
            [original, original, outlier],
            [original | {"amount": -0.0}, late],
            [txn(None)],
        ),
        job,
    )
    replay(messages(spark, [txn(1), original], first_day=30), job)
    assert_rows_equal(
        job.result(), [row.values() for row in (original, outlier, late, txn(1))]
    )
    assert not Path(job.checkpoint, "state").exists()


def test_mule_transfers_match_cash_outs_regardless_of_arrival_order_or_lateness(
    spark, at
):
    def make_cash_out(step):
        return txn(step, "CASH_OUT", sender="C-mule")

    job = MuleStream(spark, at)
    daily_batches = (
        [txn()],
        [make_cash_out(47), make_cash_out(48)],
        [make_transfer(None, "C-mule", 23), make_cash_out(22), make_cash_out(23)],
    )
    replay(messages(spark, *daily_batches), job)
    replay(messages(spark, [make_cash_out(30)], first_day=30), job)
    pairs_df = job.result().select("source_account", "transfer_step", "cash_out_step")
    assert_rows_equal(pairs_df, [(None, 23, 23), (None, 23, 30), (None, 23, 47)])
    assert not Path(job.checkpoint, "state").exists()


def test_context_refresh_affects_only_subsequent_alerts(spark, at):
    write_history(history(spark, [txn()]), at.history)
    Path(at.profiles).mkdir()
    job = EnrichedFraudStream(spark, at)
    replay(messages(spark, [make_suspicious_txn(step=1)]), job)
    write_history(history(spark, [txn(isFraud=1)]), at.history, mode="append")
    job.refresh_context()
    replay(messages(spark, [make_suspicious_txn(step=2)], first_day=1), job)
    assert_rows_equal(
        job.result().select("step", "receiver_fraud_count"), [(1, 0), (2, 1)]
    )


def test_running_totals_compact_increments_and_expire_only_current_run_files(
    spark, tmp_path
):
    def open_totals():
        return RunningTotals(
            spark, str(tmp_path), SummaryStream.schema, merge_summaries, fold_every=2
        )

    summary_df = daily_summary(history(spark, [txn()]))
    previous_run = open_totals()
    totals = open_totals()
    previous_run.seed(summary_df)
    previous_run.add(0, summary_df)
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 6):
        totals.add(batch_id, summary_df)
        assert totals.read().first().transaction_volume == batch_id + 2
    stored_partitions = {
        f"{path.parent.name[0]}{path.name.removeprefix('batch_id=')}"
        for path in tmp_path.glob("*/*")
    }
    assert stored_partitions == {"s-1", "i0", "s3", "i4", "s5", "i6"}
