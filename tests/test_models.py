"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

import numpy as np
import pandas as pd
import pytest

from ledgerloom.jobs import training
from ledgerloom.models import fraud
from ledgerloom.models.anomalies import anomaly_scores
from ledgerloom.models.clusters import customer_clusters
from ledgerloom.models.fraud import FraudModel, select_alert_threshold
from ledgerloom.models.records import week_index, weekly_account_history, with_records
from ledgerloom.models.risk_weights import TERMS
from ledgerloom.models.volume import forecast_volume
from ledgerloom.operators.fraud import flag_fraud
from ledgerloom.operators.lifetime_value import COMPONENTS, clv_scores
from ledgerloom.queries import dataset, predictions
from ledgerloom.queries.fraud import FRAUD_STREAM_SQL
from ledgerloom.queries.scores import CLV_SCORES_SQL, RISK_FACTORS_SQL
from ledgerloom.rules import TriagePolicy
from tests.building import history, read_rows, txn, write_tables
from tests.comparing import assert_rows_equal, fetch


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def copy_with_modified_last_steps(tmp_path, data_dir, last_steps, transform):
    """Copy the dataset, replacing each row in the last `last_steps` steps with the rows returned by `transform`."""
    rows = read_rows(data_dir)
    cutoff = max(row["step"] or 0 for row in rows) - last_steps
    modified = [
        new_row
        for row in rows
        for new_row in (transform(row) if (row["step"] or 0) > cutoff else [row])
    ]
    return write_tables(
        tmp_path,
        txn_history=modified,
        customer_profiles=read_rows(data_dir, "customer_profiles"),
    )


def test_fraud_model_beats_rule_and_saved_model_reproduces_scores(spark, bank):
    locations = dataset.create_dataset_locations(spark, bank)
    scored_df = training.train_fraud_model(spark, locations)
    holdout_pdf = scored_df.toPandas()
    metrics = spark.read.parquet(locations.path("fraud_model_quality")).first()
    assert metrics.model_auc == pytest.approx(
        auc(holdout_pdf.fraud_probability, holdout_pdf.isFraud == 1)
    )
    assert metrics.model_auc > max(0.9, metrics.rule_auc)
    inference_df = dataset.history(spark, bank).where(
        f"step > {holdout_pdf.step.max() - 168}"
    )
    assert_rows_equal(
        training.apply_fraud_model(locations, inference_df).select(*scored_df.columns),
        scored_df,
    )


def test_transactions_join_account_history_from_prior_weeks_only(spark, any_size):
    def transfer(step, sender, receiver, amount=100.0, label=0):
        return txn(step, "TRANSFER", amount, sender) | {
            "nameDest": receiver,
            "isFraud": label,
        }

    # The weeks end at steps 168, 336 and 504.
    rows = [
        *[transfer(1, "A", "B")] * 30,
        transfer(168, "A", "B", 9e4, 1),
        transfer(169, "B", "A"),
        transfer(504, "A", "C", None, 1),
    ]
    rows += [transfer(None, "A", "B", label=1), transfer(400, None, None)]
    inputs = [
        transfer(168, "A", "B"),
        transfer(169, "B", "A"),
        *[transfer(504, "A", "C")] * 30,
        transfer(505, "A", "C"),
    ]
    inputs += [transfer(None, "C", "new"), transfer(9000, None, "B")]
    joined_df = with_records(
        history(spark, inputs),
        weekly_account_history(history(spark, rows), 504),
        week_index(504),
    )
    expected = [
        (168, None, None, None, None),
        (169, 0, 0, None, 0),
        *[(504, 31, 1, 11, None)] * 30,
    ]
    expected += [
        (505, 32, 2, 11, 1),
        (None, 0, 0, None, None),
        (9000, None, None, None, 1),
    ]
    columns = (
        "step",
        "sender.sent",
        "sender.sent_frauds",
        "sender.top_band",
        "receiver.received_frauds",
    )
    assert_rows_equal(joined_df.select(*columns), expected)


def test_all_rows_are_scored_but_only_transfers_and_cash_outs_join_account_history(
    spark, monkeypatch
):
    def spy_with_records(df, *args):
        joined_types.update(row.type for row in df.collect())
        return with_records(df, *args)

    joined_types = set()
    types = ("TRANSFER", "CASH_OUT", "PAYMENT", "CASH_IN", "transfer", None)
    rows = [
        txn(step, kind, isFraud=int(kind == "TRANSFER"))
        for step in (1, 200, 200, 400, None)
        for kind in types
    ]
    txn_df = history(spark, rows)
    monkeypatch.setattr(fraud, "with_records", spy_with_records)
    model = FraudModel.fit(txn_df, 400)
    scored_rows = model.score(txn_df).collect()
    assert joined_types == {"TRANSFER", "CASH_OUT"} and len(scored_rows) == len(rows)
    monkeypatch.setattr(fraud, "_with_needed_records", with_records)
    assert_rows_equal(model.score(txn_df), scored_rows)


def test_failed_training_leaves_active_model_unchanged(spark, unruly, monkeypatch):
    locations = dataset.create_dataset_locations(spark, unruly)
    with pytest.raises(FileNotFoundError, match="No fraud model"):
        training.load_latest_fraud_model(spark, locations)
    training.train_fraud_model(spark, locations)
    active, _ = training.load_latest_fraud_model(spark, locations)
    monkeypatch.setattr(FraudModel, "score", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        training.train_fraud_model(spark, locations)
    latest, _ = training.load_latest_fraud_model(spark, locations)
    assert active.records.count() and set(latest.records.inputFiles()) == set(
        active.records.inputFiles()
    )


def test_selects_lowest_alert_threshold_meeting_precision_target_with_margin(spark):
    label_counts = {
        0.95: (3, 0),
        0.8: (40, 5),
        0.6: (30, 20),
        0.55: (5, 40),
        0.2: (500, 0),
    }
    rows = [
        (score, label)
        for score, (n_pos, n_neg) in label_counts.items()
        for label in [1] * n_pos + [0] * n_neg
    ]
    holdout_df = spark.createDataFrame(rows, "fraud_probability double, isFraud int")
    expected = {0.5: 0.55, 0.65: 0.6, 0.73: 0.8, 0.99: 0.8}
    assert {
        target: select_alert_threshold(holdout_df, TriagePolicy(min_precision=target))
        for target in expected
    } == expected
    assert select_alert_threshold(holdout_df.limit(0), TriagePolicy()) == 0.5


@pytest.fixture(scope="module")
def stream_precision(spark, bank):
    """Return the precision of the model stream's alerts on messages not seen during training."""
    return (predictions.fraud_model_stream(spark, bank).toPandas().isFraud == 1).mean()


def test_model_stream_precision_exceeds_rule_precision(bank, stream_precision):
    [(rule_precision,)] = fetch(
        bank, f"SELECT avg((isFraud = 1)::INT) FROM ({FRAUD_STREAM_SQL})"
    )
    assert stream_precision > rule_precision


def test_model_stream_precision_exceeds_70_percent(stream_precision):
    assert stream_precision > 0.7


def test_churn_model_beats_idle_time_baseline_and_saved_model_scores_customers(
    spark, bank
):
    locations = dataset.create_dataset_locations(spark, bank)
    holdout_pdf = training.train_churn_model(spark, locations).toPandas()
    metrics = spark.read.parquet(locations.path("churn_model_quality")).first()
    assert metrics.model_auc == pytest.approx(
        auc(holdout_pdf.churn_probability, holdout_pdf.went_quiet)
    )
    assert metrics.idle_time_auc == pytest.approx(
        auc(holdout_pdf.idle_steps, holdout_pdf.went_quiet)
    )
    assert metrics.model_auc > metrics.idle_time_auc
    latest_pdf = training.apply_churn_model(spark, locations).toPandas()
    assert (
        set(latest_pdf.customerId) >= set(holdout_pdf.customerId)
        and latest_pdf.churn_probability.between(0, 1).all()
    )


def test_value_forecast_beats_previous_week_baseline(spark, bank):
    log_amounts = np.log1p(
        predictions.customer_value_forecast(spark, bank).drop("customerId").toPandas()
    )
    rmsle = np.sqrt((log_amounts.sub(log_amounts.actual_amount, axis=0) ** 2).mean())
    assert rmsle.predicted_amount < 0.95 * rmsle.previous_amount


def test_volume_forecast_beats_per_type_mean_baseline(spark, bank):
    forecast_pdf = predictions.volume_forecast(spark, bank).toPandas()
    txn_pdf = pd.DataFrame(read_rows(bank))
    train_pdf = txn_pdf[txn_pdf.step < forecast_pdf.step.min()]
    baseline = forecast_pdf.type.map(train_pdf.type.value_counts()) / (
        forecast_pdf.step.min() - txn_pdf.step.min()
    )
    mae = (forecast_pdf.predicted_volume - forecast_pdf.actual_volume).abs().mean()
    assert mae <= 0.8 * (baseline - forecast_pdf.actual_volume).abs().mean()


@pytest.mark.parametrize("kind", ["PAYMENT", "NEVER_SEEN"])
def test_volume_forecast_is_robust_to_one_hour_spike_of_duplicates(spark, kind):
    normal_rows = [txn(step) for step in range(28 * 24) if step % 24 >= 12] * 5
    forecast = forecast_volume(
        history(spark, normal_rows + [txn(3, kind)] * 5000), cutoff=28 * 24 - 1
    ).collect()
    for row in forecast:
        assert row.predicted_volume == pytest.approx(
            5 * (row.type == "PAYMENT" and row.step % 24 >= 12), abs=0.5
        )


@pytest.mark.parametrize("days", [30, 900])
def test_volume_forecast_captures_recent_daily_peak_regardless_of_history_length(
    spark, days
):
    rows = [txn(step) for step in range(days * 24)] + [
        txn(day * 24 + 9, "PAYROLL") for day in range(days)[-14:]
    ] * 1000
    for row in (
        forecast_volume(history(spark, rows), cutoff=days * 24 - 1)
        .where("type = 'PAYROLL'")
        .collect()
    ):
        assert row.predicted_volume == pytest.approx(
            1000 * (row.step % 24 == 9), rel=0.25
        )


def test_volume_forecast_predicts_zero_for_inactive_day_of_week(spark):
    rows = [txn(step) for step in range(28 * 24) if step % 168 >= 24] * 3
    forecast = (
        forecast_volume(history(spark, rows), cutoff=28 * 24 - 1, horizon=48)
        .orderBy("step")
        .collect()
    )
    assert [row.predicted_volume for row in forecast] == [0] * 24 + [3] * 24


LATEST_STEP_SQL = "(SELECT max(step) FROM txn_history)"
PREDICTION_SQL = {
    "fraud_classifier": f"""
        SELECT step, type, amount, nameOrig, nameDest, isFraud FROM txn_history WHERE step > {LATEST_STEP_SQL} - 168""",
    "churn_model": f"""
        SELECT nameOrig, segment, min({LATEST_STEP_SQL} - 73 - step) FILTER (step <= {LATEST_STEP_SQL} - 73) AS idle,
               max(step) <= {LATEST_STEP_SQL} - 73
        FROM txn_history LEFT JOIN customer_profiles ON nameOrig = customerId
        WHERE nameOrig LIKE 'C%' GROUP BY nameOrig, segment HAVING idle IS NOT NULL""",
    "customer_value_forecast": f"""
        SELECT nameOrig, greatest(sum(amount) FILTER ({LATEST_STEP_SQL} - step BETWEEN 168 AND 335), 0),
               greatest(sum(amount) FILTER ({LATEST_STEP_SQL} - step < 168), 0)
        FROM txn_history WHERE nameOrig LIKE 'C%' GROUP BY nameOrig HAVING min(step) <= {LATEST_STEP_SQL} - 168""",
    "volume_forecast": f"""
        WITH hours AS (
            SELECT DISTINCT type, {LATEST_STEP_SQL} - unnest(range(24)) AS step FROM txn_history
            WHERE txn_history.step <= {LATEST_STEP_SQL} - 24 AND type IS NOT NULL
        )
        SELECT type, step, count(txn_history.step) FROM hours LEFT JOIN txn_history USING (type, step) GROUP BY ALL""",
}


@pytest.mark.parametrize("name", PREDICTION_SQL)
def test_edge_case_predictions_are_in_range_and_other_columns_match_sql(
    spark, unruly, name
):
    rows = getattr(predictions, name)(spark, unruly).collect()
    assert_rows_equal([row[:-1] for row in rows], fetch(unruly, PREDICTION_SQL[name]))
    assert all(0 <= row[-1] <= (1e12 if "forecast" in name else 1) for row in rows)


@pytest.mark.parametrize(
    ("name", "last_steps", "outcome"),
    [
        ("churn_model", 73, "went_quiet"),
        ("customer_value_forecast", 168, "actual_amount"),
        ("volume_forecast", 24, "actual_volume"),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, tmp_path, unruly, name, last_steps, outcome
):
    modified_dir = copy_with_modified_last_steps(
        tmp_path,
        unruly,
        last_steps,
        lambda row: [txn(row["step"], "NEW", 9e9, "C7")] * 2,
    )
    query = getattr(predictions, name)
    assert_rows_equal(
        query(spark, modified_dir).drop(outcome), query(spark, unruly).drop(outcome)
    )


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, tmp_path, unruly):
    modified_dir = copy_with_modified_last_steps(
        tmp_path, unruly, 168, lambda row: [row | {"isFraud": 1, "isFlaggedFraud": 1}]
    )
    assert_rows_equal(
        *(
            predictions.fraud_classifier(spark, path).drop("isFraud")
            for path in (modified_dir, unruly)
        )
    )


@pytest.mark.parametrize("folder", ["bank", "unruly"])
def test_risk_weights_minimize_regularized_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT {", ".join(TERMS[:-1])}, 1, EXISTS (
            SELECT 1 FROM txn_history
            WHERE nameOrig IS NOT DISTINCT FROM customerId AND isFraud = 1 AND step > {LATEST_STEP_SQL} - 168
        ) FROM ({RISK_FACTORS_SQL})"""
    features, labels = np.hsplit(np.array(fetch(data_dir, sql), float), [-1])
    weights_pdf = (
        predictions.risk_weight_fit(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[list(TERMS)]
    )
    weights = weights_pdf.weight.to_numpy()
    gradient = features.T @ (
        1 / (1 + np.exp(-features @ weights)) - labels.ravel()
    ) + weights * [1, 1, 1, 1, 0]
    assert np.abs(gradient).max() < 1e-5
    assert weights_pdf.odds_ratio.to_numpy() == pytest.approx(np.exp(weights))


@pytest.mark.parametrize("folder", ["bank", "unruly"])
def test_clusters_converge_with_inertia_no_higher_than_score_quintiles(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    locations = dataset.create_dataset_locations(spark, data_dir)
    clusters_df = training.cluster_customers(spark, locations)
    quintile_sql = f"""
        SELECT customerId, {", ".join(COMPONENTS)}, ntile(5) OVER (ORDER BY clv_score, customerId NULLS FIRST)
        FROM ({CLV_SCORES_SQL}) WHERE clv_score IS NOT NULL"""
    quintile_rows = fetch(data_dir, quintile_sql)
    assert_rows_equal(
        clusters_df.drop("cluster_id"), [row[:-1] for row in quintile_rows]
    )

    def compute_inertia(rows):
        groups = (
            pd.DataFrame(rows, columns=clusters_df.columns)
            .drop(columns="customerId")
            .groupby("cluster_id")
        )
        return groups.var(ddof=0).sum(axis=1) @ groups.size()

    rows = clusters_df.collect()
    assert compute_inertia(rows) <= compute_inertia(quintile_rows)
    profiles_pdf = (
        spark.read.parquet(locations.path("cluster_profiles"))
        .orderBy("cluster_id")
        .toPandas()
    )
    assert list(profiles_pdf.cluster_id) == list(
        range(5)
    ) and profiles_pdf.account_count.sum() == len(rows)
    centroids = profiles_pdf[list(COMPONENTS)].to_numpy()
    assert (
        np.mean(
            [
                np.linalg.norm(centroids - row[1:-1], axis=1).argmin() == row.cluster_id
                for row in rows
            ]
        )
        >= 0.99
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_cluster_count_matches_distinct_points_up_to_k(spark, distinct):
    rows = [
        txn(amount=float(n), sender=f"C{n}-{copy}")
        for n in range(distinct)
        for copy in range(300 if n else 1)
    ]
    clusters = (
        customer_clusters(clv_scores(history(spark, rows)))
        .drop("customerId")
        .distinct()
        .collect()
    )
    assert len(clusters) == distinct and {row.cluster_id for row in clusters} == set(
        range(min(distinct, 5))
    )


def test_unsupervised_anomaly_scores_detect_fraud(spark, bank):
    scored_pdf = predictions.transaction_anomaly_scores(spark, bank).toPandas()
    assert auc(scored_pdf.anomaly_score, scored_pdf.isFraud == 1) > 0.85


def test_edge_case_rows_keep_their_fields_and_get_anomaly_scores(
    spark, crowded, unruly
):
    scored_rows = predictions.transaction_anomaly_scores(spark, unruly).collect()
    assert_rows_equal(
        [row[:-2] for row in scored_rows], [row.values() for row in read_rows(unruly)]
    )
    assert all(0 <= row.anomaly_score < 1000 and row.main_reason for row in scored_rows)


def test_amount_anomaly_is_relative_to_sender_history(spark):
    rows = [
        txn(amount=20.0, sender="C-modest"),
        txn(amount=90_000.0, sender="C-wealthy"),
    ] * 200
    rows += [
        txn(14, amount=90_000.0, sender=name) for name in ("C-modest", "C-wealthy")
    ]
    low_spender, high_spender = (
        anomaly_scores(history(spark, rows))
        .where("step = 14")
        .orderBy("nameOrig")
        .collect()
    )
    assert (
        low_spender.main_reason == "UNUSUAL_AMOUNT"
        and low_spender.anomaly_score > 5 + high_spender.anomaly_score
    )
