"""Streaming fraud alerts: raw alerts for downstream systems, enriched alerts for triage, and model-based alerts."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from ledgerloom.functions.measures import null_as_false, is_fraud, percent
from ledgerloom.jobs.training import load_latest_fraud_model
from ledgerloom.locations import FRAUD_TOPIC
from ledgerloom.models.fraud import FraudModel
from ledgerloom.operators.fraud import flag_fraud, is_suspicious
from ledgerloom.operators.risk import risk_scores
from ledgerloom.plans.scratch import MaterializedTable, observe_metrics, save
from ledgerloom.plans.skew import HotKeys, fits_broadcast
from ledgerloom.schema import FIELDS, MESSAGE_ID_COLUMNS, TRANSACTION_SCHEMA
from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.history import read_history
from ledgerloom.sources.messages import decode_rows, encode_rows
from ledgerloom.sources.profiles import read_profiles
from ledgerloom.sources.results import create_single_row_df
from ledgerloom.streaming.job import ForeachBatchJob

log = logging.getLogger(__name__)


class FraudStream(ForeachBatchJob):
    """Publishes each suspicious transaction, keyed by sender, and records the flag rate of every batch.

    Late rows are never dropped. A batch replayed after a crash republishes its alerts but does not duplicate metrics.
    """

    name = "fraud_metrics"
    interval = "10 seconds"

    @cached_property
    def metrics(self) -> BatchLog:
        """Message count, flagged count and flagged percentage for each non-empty batch."""
        return BatchLog(
            self.spark,
            self.path,
            "total_count long, flagged_count long, fraud_rate double",
        )

    def watched_types(self) -> Sequence[str]:
        return self.policies.fraud.types

    def transform(self, transactions: DataFrame) -> DataFrame:
        # Unflagged messages are only counted, so they are kept as nulls.
        return transactions.select(
            when(is_suspicious(self.policies.fraud), struct(*FIELDS)).alias("alert")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Observe the message count while publishing, so the batch is read once and needs no caching.
        batch_df, observation = observe_metrics(batch_df)
        alerts = batch_df.filter(col("alert").isNotNull()).select("alert.*")
        flagged_count = self.at.topic(FRAUD_TOPIC).publish(
            encode_rows(alerts, key="nameOrig")
        )
        total_count = observation.get["count"]
        if total_count:
            total_col = lit(total_count).cast("long")
            flagged_col = lit(flagged_count).cast("long")
            metrics_df = create_single_row_df(
                self.spark,
                total_count=total_col,
                flagged_count=flagged_col,
                fraud_rate=percent(flagged_col, total_col),
            )
            self.metrics.write(batch_id, metrics_df)
            log.info(
                "Batch %d: flagged %d of %d messages.",
                batch_id,
                flagged_count,
                total_count,
            )

    def result(self) -> DataFrame:
        """Return the key and decoded transaction of each message in the alert topic."""
        return decode_rows(
            self.at.topic(FRAUD_TOPIC).read(self.spark),
            TRANSACTION_SCHEMA,
            key="alert_key",
        )


class EnrichedFraudStream(ForeachBatchJob):
    """Writes alerts enriched with the sender's profile and risk score, and the receiver's labelled fraud count."""

    name = "enriched_fraud_alerts"
    interval = "1 minute"

    @cached_property
    def alerts(self) -> BatchLog:
        return BatchLog(
            self.spark,
            self.path,
            "msg_partition long, msg_offset long, step int, amount double, customerId string, nameDest string, "
            "name string, segment string, risk_score double, risk_tier string, receiver_fraud_count long",
        )

    @cached_property
    def context(self) -> BatchLog:
        """Account lookup table for enrichment. Each refresh writes a new snapshot, and batches read the latest."""
        return BatchLog(
            self.spark,
            self.at.path("alert_context"),
            "account string, name string, segment string, risk_score double, risk_tier string, "
            "receiver_fraud_count long",
        )

    def prepare(self) -> None:
        if not self.context.batch_ids():
            self.refresh_context()

    def refresh_context(self) -> None:
        """Rebuild the lookup table from the history and profiles. Safe to call while the stream is running."""
        history = read_history(self.spark, self.at.history)
        profiles = read_profiles(self.spark, self.at.profiles).select(
            "customerId", "name", "segment"
        )
        fraud_by_receiver = history.filter(is_fraud()).groupBy(
            col("nameDest").alias("customerId")
        )
        account_context = profiles.join(
            risk_scores(history, self.policies.risk), "customerId", "full"
        ).join(
            fraud_by_receiver.agg(count("*").alias("receiver_fraud_count")),
            "customerId",
            "full",
        )
        current_version = max(self.context.batch_ids(), default=-1)
        self.context.write(
            current_version + 1,
            account_context.withColumnRenamed("customerId", "account"),
            temporary=True,
        )
        self.context.expire(before=current_version)

    def watched_types(self) -> Sequence[str]:
        return self.policies.fraud.types

    def transform(self, transactions: DataFrame) -> DataFrame:
        alerts = flag_fraud(transactions, self.policies.fraud)
        return alerts.select(
            *MESSAGE_ID_COLUMNS,
            "step",
            "amount",
            col("nameOrig").alias("customerId"),
            "nameDest",
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = save(batch_df)
        if alerts.count:
            account_context = self.context.read_batches(self.context.batch_ids()[-1:])
            self.alerts.write(batch_id, _enrich_alerts(alerts, account_context))
        alerts.discard()

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")


class FraudModelStream(ForeachBatchJob):
    """Writes transactions whose fraud probability meets the model's threshold, along with the rule-based flag.

    The model is loaded once per job instance, so a newly trained one takes effect when the application restarts.
    """

    name = "fraud_model_alerts"
    interval = "10 seconds"

    @cached_property
    def alerts(self) -> BatchLog:
        schema = f"msg_partition long, msg_offset long, {TRANSACTION_SCHEMA.toDDL()}, fraud_probability double"
        return BatchLog(self.spark, self.path, f"{schema}, flagged_by_rule boolean")

    @cached_property
    def trained(self) -> tuple[FraudModel, float]:
        return load_latest_fraud_model(self.spark, self.at)

    def prepare(self) -> None:
        model, threshold = self.trained
        log.info(
            "The fraud model knows the history up to step %d, and alerts from %.2f.",
            model.latest_step,
            threshold,
        )

    def transform(self, transactions: DataFrame) -> DataFrame:
        return transactions.select(
            *MESSAGE_ID_COLUMNS,
            *FIELDS,
            null_as_false(is_suspicious(self.policies.fraud)).alias("flagged_by_rule"),
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        transactions, (model, threshold) = save(batch_df), self.trained
        if transactions.count:
            if fits_broadcast(transactions):
                # A typical batch has few accounts, so a broadcast semi join filters the records without a shuffle.
                accounts = transactions.rows.select(
                    explode(array("nameOrig", "nameDest")).alias("account")
                )
                model = replace(
                    model,
                    records=model.records.join(broadcast(accounts), "account", "semi"),
                )
            self.alerts.write(
                batch_id,
                model.score(transactions.rows, transactions.count).filter(
                    col("fraud_probability") >= threshold
                ),
            )
        transactions.discard()

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")


def _enrich_alerts(alerts: MaterializedTable, account_context: DataFrame) -> DataFrame:
    """Left join each alert to its sender and receiver attributes in `account_context`."""
    lookups = {
        "customerId": account_context.drop("receiver_fraud_count"),
        "nameDest": account_context.select("account", "receiver_fraud_count").dropna(),
    }
    enriched = alerts.rows
    can_broadcast = fits_broadcast(alerts)
    for join_key, lookup in lookups.items():
        lookup = lookup.withColumnRenamed("account", join_key)
        if can_broadcast:
            # A typical batch has few accounts, so a broadcast semi join filters the lookup without a shuffle.
            lookup = lookup.join(
                broadcast(alerts.rows.select(join_key)), join_key, "semi"
            )
        enriched = HotKeys.find(alerts.rows, [join_key], alerts.count).join(
            enriched, lookup, "left"
        )
    return enriched.fillna(0, ["receiver_fraud_count"])
