"""Model training jobs. Each saves its results, and classifiers also save metrics for a holdout period."""

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.functions.measures import null_as_false, is_fraud
from ledgerloom.locations import Locations
from ledgerloom.models.clusters import cluster_profiles, customer_clusters
from ledgerloom.models.customers import (
    build_behaviour_features,
    fit_churn_model,
    with_churn_probability,
    with_profile,
)
from ledgerloom.models.fraud import FraudModel, select_alert_threshold
from ledgerloom.models.linear import area_under_roc
from ledgerloom.operators.fraud import is_suspicious
from ledgerloom.operators.lifetime_value import clv_scores
from ledgerloom.operators.periods import latest_step
from ledgerloom.plans.scratch import save
from ledgerloom.rules import WEEK_STEPS, Policies
from ledgerloom.session import run_concurrently
from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.history import read_history
from ledgerloom.sources.profiles import read_profiles
from ledgerloom.sources.results import overwrite_table, create_single_row_df

log = logging.getLogger(__name__)


def train_fraud_model(
    spark: SparkSession, at: Locations, policies: Policies = Policies()
) -> DataFrame:
    """Train on all but the latest week, and write that week's transactions with their `fraud_probability`.

    The holdout week is also used to select the streaming alert threshold. The classifier, historical features and
    threshold are published atomically, so neither a failed training run nor a running stream can mix versions.
    """
    txn = read_history(spark, at.history)
    model = FraudModel.fit(txn, latest_step(txn) or 0)
    relative_path = f"trained/{uuid.uuid4().hex}"
    model.store(f"{at.path('fraud_model')}/{relative_path}")

    columns = (
        "step",
        "type",
        "amount",
        "nameOrig",
        "nameDest",
        "isFraud",
        "fraud_probability",
    )
    holdout = model.score(txn.filter(col("step") > model.latest_step - WEEK_STEPS))
    is_flagged = null_as_false(is_suspicious(policies.fraud)).alias("flagged")
    scored = overwrite_table(
        holdout.select(*columns, is_flagged), at.path("fraud_model_scores")
    )
    _report_auc(
        at,
        "fraud_model",
        scored,
        is_fraud(),
        {"model": "fraud_probability", "rule": "flagged"},
    )

    metadata = {
        "name": relative_path,
        "latest_step": model.latest_step,
        "threshold": select_alert_threshold(scored, policies.triage),
    }
    version_log = _fraud_model_version_log(spark, at)
    version = max(version_log.batch_ids(), default=0) + 1
    version_log.write(
        version,
        create_single_row_df(
            spark, **{column: lit(value) for column, value in metadata.items()}
        ),
    )
    return scored.select(*columns)


def load_latest_fraud_model(
    spark: SparkSession, at: Locations
) -> tuple[FraudModel, float]:
    """Return the latest published fraud model and its alert threshold."""
    version_log = _fraud_model_version_log(spark, at)
    if not (published_versions := version_log.batch_ids()):
        raise FileNotFoundError(
            f"No fraud model has been trained in {at.path('fraud_model')} yet."
        )
    relative_path, step, threshold = version_log.read_batches(
        published_versions[-1:]
    ).first()
    return (
        FraudModel.load(spark, f"{at.path('fraud_model')}/{relative_path}", step),
        threshold,
    )


def apply_fraud_model(at: Locations, txn: DataFrame) -> DataFrame:
    """Score transactions with the latest published model."""
    model, _ = load_latest_fraud_model(txn.sparkSession, at)
    return model.score(txn)


def train_churn_model(
    spark: SparkSession, at: Locations, policies: Policies = Policies()
) -> DataFrame:
    """Train a model to predict which customers become dormant, holding out the latest dormancy window.

    Returns each customer's `churn_probability` at the start of that window, along with the observed outcome.
    """
    txn = read_history(spark, at.history)
    horizon = policies.dormancy.dormant_after + 1
    cutoff = (latest_step(txn) or 0) - horizon
    features = save(
        with_profile(
            build_behaviour_features(txn, cutoff, horizon),
            read_profiles(spark, at.profiles),
        )
    ).rows
    model = fit_churn_model(features.filter(col("cutoff") < cutoff))
    model.write().overwrite().save(at.path("churn_model"))

    scored = with_churn_probability(
        features.filter(col("cutoff") == cutoff), model
    ).select(
        "customerId",
        "segment",
        col("idle_steps").try_cast("int"),
        "went_quiet",
        "churn_probability",
    )
    score_columns = {"model": "churn_probability", "idle_time": "idle_steps"}
    _report_auc(at, "churn_model", scored, col("went_quiet"), score_columns)
    return scored


def apply_churn_model(
    spark: SparkSession, at: Locations, policies: Policies = Policies()
) -> DataFrame:
    """Overwrite every customer's `churn_probability` as of the latest step, using the saved model."""
    txn = read_history(spark, at.history)
    features = build_behaviour_features(
        txn, latest_step(txn) or 0, policies.dormancy.dormant_after + 1, earlier=0
    )
    model = LogisticRegressionModel.load(at.path("churn_model"))
    scored = with_churn_probability(
        with_profile(features, read_profiles(spark, at.profiles)), model
    )
    return overwrite_table(
        scored.select("customerId", "idle_steps", "churn_probability"),
        at.path("churn_scores"),
    )


def cluster_customers(
    spark: SparkSession, at: Locations, policies: Policies = Policies()
) -> DataFrame:
    """Write each account's cluster assignment and each cluster's mean and size; return the assignments."""
    scores = clv_scores(read_history(spark, at.history), policies.value)
    clusters = overwrite_table(customer_clusters(scores), at.path("customer_clusters"))
    overwrite_table(cluster_profiles(clusters), at.path("cluster_profiles"))
    return clusters


def _fraud_model_version_log(spark: SparkSession, at: Locations) -> BatchLog:
    return BatchLog(
        spark,
        f"{at.path('fraud_model')}/versions",
        "name string, latest_step int, threshold double",
    )


def _report_auc(
    at: Locations,
    model_name: str,
    scored: DataFrame,
    label: Column,
    score_columns: Mapping[str, str],
) -> None:
    """Log and write the area under the ROC curve for each named score column."""
    auc_tasks = [
        partial(area_under_roc, scored, col(column), label)
        for column in score_columns.values()
    ]
    metrics = {
        f"{name}_auc": auc
        for name, auc in zip(
            score_columns, run_concurrently(scored.sparkSession, *auc_tasks)
        )
    }
    log.info("Quality of %s on held-out data: %s", model_name, metrics)
    metrics_df = create_single_row_df(
        scored.sparkSession, **{name: lit(auc) for name, auc in metrics.items()}
    )
    overwrite_table(metrics_df, at.path(f"{model_name}_quality"))
