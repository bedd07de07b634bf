"""Model scores and forecasts. Predictions cover the end of the history and are returned alongside actuals."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import training
from ledgerloom.models.anomalies import anomaly_scores
from ledgerloom.models.customers import forecast_value
from ledgerloom.models.risk_weights import fit_risk_weights
from ledgerloom.models.volume import forecast_volume
from ledgerloom.operators.periods import latest_step
from ledgerloom.queries.dataset import history, create_dataset_locations, messages
from ledgerloom.rules import DAY_STEPS, WEEK_STEPS
from ledgerloom.streaming.fraud import FraudModelStream
from ledgerloom.streaming.replay import replay


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on the labelled history, save it, and score the latest week."""
    return training.train_fraud_model(spark, create_dataset_locations(spark, data_dir))


def fraud_model_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and alert threshold on the history, then log predicted fraud from the topic, restarting halfway."""
    locations = create_dataset_locations(spark, data_dir)
    training.train_fraud_model(spark, locations)
    job = FraudModelStream(spark, locations)
    replay(messages(spark, data_dir), job, batches=2)
    return job.result()


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts which customers will become inactive for more than 72 hours."""
    return training.train_churn_model(spark, create_dataset_locations(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by lifetime value components, as an alternative to fixed tiers."""
    return training.cluster_customers(spark, create_dataset_locations(spark, data_dir))


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four risk factor weights to the fraud labels, as a replacement for equal weighting."""
    return fit_risk_weights(history(spark, data_dir))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the amount each customer sends in the latest week from the preceding weeks."""
    history_df = history(spark, data_dir)
    return forecast_value(
        history_df, cutoff=(latest_step(history_df) or 0) - WEEK_STEPS
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly transaction counts by type for the last 24 hours from the preceding hours."""
    history_df = history(spark, data_dir)
    return forecast_volume(
        history_df, cutoff=(latest_step(history_df) or 0) - DAY_STEPS
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its sender, to surface unlabelled fraud."""
    return anomaly_scores(history(spark, data_dir))
