"""End-to-end pipeline from CSV exports to all scores and reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.archive import register_history
from ledgerloom.jobs.intake import publish_csv
from ledgerloom.jobs.reports import run_report
from ledgerloom.jobs.scoring import score_risk, score_lifetime_value
from ledgerloom.locations import Locations
from ledgerloom.operators.periods import require_steps
from ledgerloom.operators.quality import control_totals
from ledgerloom.rules import Policies
from ledgerloom.session import run_concurrently
from ledgerloom.streaming.churn import ChurnStream
from ledgerloom.streaming.fraud import FraudStream
from ledgerloom.streaming.landing import LandingStream


def csv_to_reports(
    spark: SparkSession,
    locations: Locations,
    exports_path: str,
    policies: Policies = Policies(),
    state_partitions: int | None = None,
) -> DataFrame:
    """Publish the exports, run the landing and alert streams, then build scores and reports from the history.

    Returns a row count and a control total for each output, for reconciling one run against another.
    If no landed row has a step, the run fails before overwriting any score or report. A rerun publishes
    and lands only the records that the previous run did not.
    """
    publish_csv(spark, locations, exports_path)
    landed_txn, fraud_alerts, churn_alerts = run_concurrently(
        spark,
        lambda: LandingStream(spark, locations, policies).catch_up(),
        lambda: FraudStream(spark, locations, policies).catch_up(),
        lambda: ChurnStream(spark, locations, policies).catch_up(state_partitions),
    )
    require_steps(landed_txn)
    register_history(spark, locations)
    risk_scores, clv_scores, compliance, customer_fraud, dormancy = run_concurrently(
        spark,
        lambda: score_risk(spark, locations, policies.risk),
        lambda: score_lifetime_value(spark, locations, policies.value),
        lambda: run_report(spark, locations, "compliance"),
        lambda: run_report(spark, locations, "customer_fraud"),
        lambda: run_report(spark, locations, "dormancy", policies.dormancy),
    )

    outputs = {
        "land_transactions": (landed_txn, "amount"),
        "fraud_stream": (fraud_alerts, "amount"),
        "churn_stream": (churn_alerts, "signal_count"),
        "risk_scores": (risk_scores, "risk_score"),
        "daily_summary": (
            spark.read.parquet(locations.path("daily_summary")),
            "fraud_count",
        ),
        "clv_scores": (clv_scores, "clv_score"),
        "compliance_summary": (compliance, "total_amount"),
        "customer_fraud_summary": (customer_fraud, "fraud_rate"),
        "dormancy_report": (dormancy, "inactivity_steps"),
    }
    return control_totals(outputs)
