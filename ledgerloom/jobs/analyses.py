"""On-demand analyses, each written to an output path named after it."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.graph import (
    brokers,
    communities,
    components,
    cycles,
    edges,
    pagerank,
    paths,
    similarity,
)
from ledgerloom.locations import RAW_TOPIC, Locations
from ledgerloom.models.anomalies import anomaly_scores
from ledgerloom.models.customers import forecast_value
from ledgerloom.models.risk_weights import fit_risk_weights
from ledgerloom.models.volume import forecast_volume
from ledgerloom.operators import (
    balances,
    boards,
    churn,
    compliance,
    customers,
    dormancy,
    estimates,
    fraud,
    investigations,
    laundering,
    quality,
    risk,
)
from ledgerloom.operators.lifetime_value import clv_percentile_ranks, clv_scores
from ledgerloom.operators.periods import require_latest_step
from ledgerloom.rules import Policies
from ledgerloom.schema import MESSAGE_ID_COLUMNS
from ledgerloom.sources.history import read_history
from ledgerloom.sources.messages import decode_transactions, payload_members
from ledgerloom.sources.profiles import read_profiles
from ledgerloom.sources.results import overwrite_table


@dataclass(frozen=True)
class AnalysisInputs:
    """Inputs available to an analysis. Each source is loaded lazily on first access."""

    spark: SparkSession
    at: Locations
    policies: Policies

    @cached_property
    def txn(self) -> DataFrame:
        return read_history(self.spark, self.at.history)

    @cached_property
    def profiles(self) -> DataFrame:
        return read_profiles(self.spark, self.at.profiles)

    @cached_property
    def messages(self) -> DataFrame:
        return self.at.topic(RAW_TOPIC).read(self.spark)

    @cached_property
    def live(self) -> DataFrame:
        """The transactions currently on the raw topic."""
        return decode_transactions(self.messages, keep=MESSAGE_ID_COLUMNS)


ANALYSES: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    "account_communities": lambda inputs: communities.account_communities(inputs.txn),
    "account_pagerank": lambda inputs: pagerank.account_pagerank(inputs.txn),
    "amount_drift": lambda inputs: quality.amount_drift(inputs.txn),
    "approx_active_accounts": lambda inputs: estimates.active_accounts(inputs.txn),
    "approx_amount_quantiles": lambda inputs: estimates.amount_quantiles(inputs.txn),
    "approx_heavy_receivers": lambda inputs: estimates.heavy_receivers(inputs.txn),
    "average_balances": lambda inputs: balances.average_balances(
        inputs.txn, inputs.policies.churn
    ),
    "balance_chain_breaks": lambda inputs: balances.balance_chain_breaks(inputs.txn),
    "balance_mismatches": lambda inputs: balances.balance_mismatches(inputs.txn),
    "broker_accounts": lambda inputs: brokers.broker_accounts(
        inputs.txn, inputs.policies.brokers
    ),
    "churn_alert_backtest": lambda inputs: churn.churn_alert_backtest(
        inputs.txn, inputs.policies.churn
    ),
    "churn_alerts_backfill": lambda inputs: churn.churn_alerts(
        inputs.txn, inputs.policies.churn
    ),
    "churn_features": lambda inputs: churn.churn_features(
        inputs.txn, inputs.policies.churn
    ),
    "circular_flow_groups": lambda inputs: cycles.circular_flow_groups(inputs.txn),
    "clv_percentile_ranks": lambda inputs: clv_percentile_ranks(
        clv_scores(inputs.txn, inputs.policies.value)
    ),
    "cohort_retention": lambda inputs: customers.cohort_retention(inputs.txn),
    "compromised_merchants": lambda inputs: investigations.compromised_merchants(
        inputs.txn
    ),
    "customer_segment_board": lambda inputs: boards.customer_segment_board(
        inputs.profiles, inputs.txn, inputs.policies
    ),
    "customer_value_forecast": lambda inputs: forecast_value(
        inputs.txn, require_latest_step(inputs.txn)
    ),
    "dormancy_reactivations": lambda inputs: dormancy.dormancy_reactivations(
        inputs.txn, inputs.policies.dormancy
    ),
    "dormancy_return_curve": lambda inputs: dormancy.dormancy_return_curve(
        inputs.txn, inputs.policies.dormancy
    ),
    "flag_fraud": lambda inputs: fraud.flag_fraud(inputs.txn, inputs.policies.fraud),
    "fraud_alert_board": lambda inputs: boards.fraud_alert_board(
        inputs.txn, inputs.policies.fraud
    ),
    "fraud_alert_context": lambda inputs: investigations.fraud_alert_context(
        inputs.txn, inputs.policies.fraud
    ),
    "fraud_cases": lambda inputs: investigations.fraud_cases(
        inputs.txn, inputs.policies.fraud, inputs.policies.triage
    ),
    "fraud_proximity": lambda inputs: paths.fraud_proximity(inputs.txn),
    "fraud_rings": lambda inputs: components.fraud_rings(inputs.txn),
    "fraud_rule_evaluation": lambda inputs: fraud.fraud_rule_evaluation(
        inputs.txn, inputs.policies.fraud
    ),
    "fraud_threshold_sweep": lambda inputs: fraud.fraud_threshold_sweep(
        inputs.txn, inputs.policies.fraud
    ),
    "funnel_alerts": lambda inputs: laundering.funnel_alerts(
        inputs.txn, inputs.policies.laundering
    ),
    "history_quality_report": lambda inputs: quality.history_quality_report(inputs.txn),
    "message_lateness": lambda inputs: quality.message_lateness(inputs.live),
    "message_schema_drift": lambda inputs: quality.message_schema_drift(
        payload_members(inputs.messages, ["msg_time"])
    ),
    "money_trail": lambda inputs: paths.money_trail(inputs.txn),
    "pass_through_alerts": lambda inputs: laundering.pass_through_alerts(
        inputs.txn, inputs.policies.laundering
    ),
    "peer_group_deviation": lambda inputs: customers.peer_group_deviation(
        inputs.profiles, inputs.txn
    ),
    "profile_coverage_gaps": lambda inputs: customers.profile_coverage_gaps(
        inputs.profiles, inputs.txn
    ),
    "repeated_transactions": lambda inputs: quality.repeated_transactions(inputs.txn),
    "retention_watchlist": lambda inputs: customers.retention_watchlist(
        inputs.profiles, inputs.txn, inputs.live, inputs.policies
    ),
    "risk_compliance_board": lambda inputs: boards.risk_compliance_board(
        inputs.txn, inputs.policies.risk
    ),
    "risk_factors": lambda inputs: risk.risk_factors(inputs.txn, inputs.policies.risk),
    "risk_score_backtest": lambda inputs: risk.risk_score_backtest(
        inputs.txn, inputs.policies.risk
    ),
    "risk_tier_migration": lambda inputs: risk.risk_tier_migration(
        inputs.txn, inputs.policies.risk
    ),
    "risk_tier_spells": lambda inputs: risk.risk_tier_spells(
        risk.risk_score_history(inputs.txn, inputs.policies.risk)
    ),
    "risk_value_matrix": lambda inputs: boards.risk_value_matrix(
        inputs.txn, inputs.policies
    ),
    "risk_weight_fit": lambda inputs: fit_risk_weights(
        inputs.txn, inputs.policies.risk
    ),
    "rolling_compliance": lambda inputs: compliance.rolling_compliance(inputs.txn),
    "similar_accounts": lambda inputs: similarity.find_similar_accounts(inputs.txn),
    "split_amount_alerts": lambda inputs: fraud.split_amount_alerts(
        inputs.txn, inputs.policies.fraud
    ),
    "top_counterparties": lambda inputs: edges.top_counterparties(inputs.txn),
    "transaction_anomaly_scores": lambda inputs: anomaly_scores(inputs.txn),
    "transfer_components": lambda inputs: components.transfer_components(inputs.txn),
    "transfer_cycles": lambda inputs: cycles.find_transfer_cycles(inputs.txn),
    "volume_forecast": lambda inputs: forecast_volume(
        inputs.txn, require_latest_step(inputs.txn)
    ),
}


def run_analysis(
    spark: SparkSession, at: Locations, name: str, policies: Policies = Policies()
) -> DataFrame:
    """Run the named analysis from `ANALYSES` and overwrite its stored result."""
    return overwrite_table(
        ANALYSES[name](AnalysisInputs(spark, at, policies)), at.path(name)
    )
