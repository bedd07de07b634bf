"""Tests for query plan properties that matter on a cluster: pruning, scan counts, skew handling and shared storage."""

import re
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    floor,
    greatest,
    lit,
    log2,
    nullif,
    when,
)

from ledgerloom.models.anomalies import anomaly_scores
from ledgerloom.operators.customers import customer_360
from ledgerloom.operators.fraud import flag_fraud
from ledgerloom.operators.periods import latest_step, filter_trailing_window
from ledgerloom.operators.risk import risk_scores
from ledgerloom.plans.ordering import with_running_max, with_running_sum
from ledgerloom.plans.scratch import (
    CHECKPOINT_SETTING,
    discarding_saved,
    save,
    get_checkpoint_root,
)
from ledgerloom.plans.skew import SALT_COLUMN, HotKeys, lookup_join
from ledgerloom.queries import dataset, fraud, marts, network, predictions, scores
from ledgerloom.session import using_settings
from ledgerloom.sources.history import read_history, write_history
from tests.building import history, txn
from tests.comparing import assert_rows_equal


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan, without AQE's initial plans."""

    def explain(df):
        df.collect()
        df.explain()
        return re.sub(
            r"^(.*)\+- == Initial Plan ==\n(\1  .*\n)*",
            "",
            capsys.readouterr().out,
            flags=re.MULTILINE,
        )

    return explain


@pytest.mark.parametrize("query", [scores.top_risk, scores.top_clv])
def test_scoring_scans_transactions_once(spark, bank, final_plan, query):
    plan = final_plan(query(spark, bank))
    assert len(re.findall(r"FileScan parquet \[[^\]]*nameOrig", plan)) == 1
    assert "Join" not in plan and "balance" not in plan


def test_customer_360_scans_transactions_once_each_for_value_risk_and_churn(
    spark, bank, final_plan
):
    plan = final_plan(
        customer_360(dataset.profiles(spark, bank), dataset.history(spark, bank))
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*nameOrig", plan)) == 3


def test_fraud_rule_predicate_is_pushed_down(spark, bank, final_plan):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "GreaterThan(amount,200000.0)" in final_plan(
            fraud.flag_fraud(spark, bank)
        )


def test_top_counterparties_applies_group_limit_before_shuffle(spark, bank, final_plan):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        final_plan(network.top_counterparties(spark, bank)),
    )


def test_trailing_window_prunes_step_partitions(spark, at, final_plan):
    write_history(history(spark, [txn(1), txn(500)]), at.history)
    recent_df = filter_trailing_window(read_history(spark, at.history), 168)
    assert re.search(r"PartitionFilters: \[[^\]]*step#\d+ >= ", final_plan(recent_df))


def test_seven_day_risk_score_does_not_read_older_files(spark, at):
    write_history(history(spark, [txn(1), txn(499), txn(500, sender="C2")]), at.history)
    [old_file] = Path(at.history).glob("step=1/*.parquet")
    old_file.write_text("corrupted on purpose for the test")
    txn_df = read_history(spark, at.history)
    assert risk_scores(txn_df).count() == 2 and latest_step(txn_df) == 500


def test_anomaly_and_cycle_joins_are_not_recomputed(
    spark, crowded, unruly, monkeypatch
):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def find_asserting_no_join(df, *args):
        assert "Join" not in df._jdf.queryExecution().analyzed().toString()
        return original_find(df, *args)

    rows_read = spark.sparkContext.accumulator(0)
    original_find = HotKeys.find
    txn_df = dataset.history(spark, unruly)
    monkeypatch.setattr(HotKeys, "find", find_asserting_no_join)
    scored_rows = anomaly_scores(txn_df.mapInArrow(count_rows, txn_df.schema)).collect()
    assert (
        rows_read.value == 2 * len(scored_rows)
        and network.transfer_cycles(spark, unruly).collect()
    )


@pytest.mark.parametrize("query", [marts.warehouse_load, predictions.fraud_classifier])
def test_hot_key_detection_does_not_trigger_upstream_joins(
    spark, crowded, unruly, monkeypatch, query
):
    def find_asserting_no_join(df, *args):
        assert "Join" not in df._jdf.queryExecution().analyzed().toString()
        return original_find(df, *args)

    original_find = HotKeys.find
    monkeypatch.setattr(HotKeys, "find", find_asserting_no_join)
    assert query(spark, unruly).collect()


def test_skewed_step_partition_is_written_by_multiple_tasks(spark, at, bank):
    skewed_df = (
        dataset.history(spark, bank)
        .repartition(8)
        .withColumn("step", greatest("step", lit(730)))
    )
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        write_history(skewed_df, at.history)
    assert len(list(Path(at.history).glob("step=730/*.parquet"))) >= 4


def test_salting_distributes_hot_key_with_identical_rows(spark, crowded):
    skewed_df = spark.range(300, numPartitions=16).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )
    salted_df = HotKeys.find(skewed_df, ["key"]).scatter(
        skewed_df.withColumn("unhashable", create_map())
    )
    bucket_counts = salted_df.groupBy("key", SALT_COLUMN).count().collect()
    assert max(row["count"] for row in bucket_counts) <= 35
    assert {row[SALT_COLUMN] for row in bucket_counts if row.key is not None} == {0}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    fact_df = spark.range(200).withColumn(
        "key", nullif(floor(log2(col("id") + 1)), lit(5))
    )
    lookup_df = spark.range(6).select(
        (col("id") % 3 * 3).alias("key"), col("id").alias("found")
    )
    assert_rows_equal(
        lookup_join(fact_df, save(lookup_df), ["key"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_lookup_above_threshold_is_not_broadcast(spark, crowded, final_plan):
    assert "Broadcast" not in final_plan(
        lookup_join(spark.range(5), save(spark.range(5)), ["id"])
    )


def test_running_aggregates_accumulate_across_blocks_and_gaps(spark):
    positions = [-9, -8, 0, 1, 2, 3, 50, 51]
    values = [3, -1, 4, 1, -5, 9, 2, 6]
    df = spark.createDataFrame(
        [(g, *row) for g in (0, 1) for row in zip(positions, values)],
        "g int, p int, v int",
    )
    for running_agg, combine in ((with_running_sum, None), (with_running_max, max)):
        expected = [
            (g, *row)
            for g in (0, 1)
            for row in zip(positions, values, accumulate(values, combine))
        ]
        assert_rows_equal(
            running_agg(df, "so_far", value="v", position="p", by=["g"], width=2),
            expected,
        )


def test_cluster_requires_shared_checkpoint_directory():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_checkpoint_root(
            make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(make_cluster_session({}))


def test_cleanup_deletes_only_tables_saved_inside_context(spark):
    outer_table = save(spark.range(1))
    with discarding_saved():
        inner_table = save(outer_table.rows)
        save(inner_table.rows).discard()
    assert outer_table.folder.exists() and not inner_table.folder.exists()
