"""Publish the dashboard and graph tables atomically, so readers never see a mix of two runs."""

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.graph.edges import account_degrees, account_edges
from ledgerloom.jobs.archive import merge_messages
from ledgerloom.locations import Locations
from ledgerloom.operators import boards
from ledgerloom.operators.customers import customer_360
from ledgerloom.operators.periods import require_latest_step
from ledgerloom.operators.quality import control_totals
from ledgerloom.rules import Policies
from ledgerloom.session import run_concurrently
from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.history import read_history
from ledgerloom.sources.profiles import read_profiles
from ledgerloom.sources.results import overwrite_table, create_single_row_df

log = logging.getLogger(__name__)

# Maps each published table to the column summed for its control total.
TABLES = {
    "fraud_alert_board": "flagged_amount",
    "customer_360": "clv_score",
    "customer_segment_board": "dormant_count",
    "risk_compliance_board": "account_count",
    "account_edges": "fraud_count",
    "account_degrees": "in_degree",
}


@dataclass(frozen=True)
class Edition:
    """An immutable snapshot of all `TABLES` from one run. It stays readable while newer ones are published."""

    spark: SparkSession
    folder: str
    as_of_step: int

    @classmethod
    def latest(cls, spark: SparkSession, at: Locations) -> "Edition":
        version_log = _version_log(spark, at)
        if not (published_versions := version_log.batch_ids()):
            raise FileNotFoundError(
                f"No dashboards have been published in {at.path('dashboards')} yet."
            )
        relative_path, as_of_step = version_log.read_batches(
            published_versions[-1:]
        ).first()
        return cls(spark, f"{at.path('dashboards')}/{relative_path}", as_of_step)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def topic_to_dashboards(
    spark: SparkSession,
    at: Locations,
    messages: DataFrame,
    policies: Policies = Policies(),
) -> DataFrame:
    """Merge `messages` into the history and publish a new `Edition` built from the full history.

    The tables are written to a new directory from a single file listing of the history. One version log entry
    then commits them all, so a run that fails midway is invisible to readers and safe to retry.
    Returns the row count and control total of the history and of each table.
    """
    merge_messages(spark, at, messages)
    txn = read_history(spark, at.history)
    profiles = read_profiles(spark, at.profiles)
    relative_path = f"editions/{uuid.uuid4().hex}"
    edition = Edition(
        spark, f"{at.path('dashboards')}/{relative_path}", require_latest_step(txn)
    )

    def write_table(table: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, f"{edition.folder}/{table}")

    def write_customer_tables() -> None:
        customers = write_table("customer_360", customer_360(profiles, txn, policies))
        regions = profiles.select("customerId", "address.region")
        write_table(
            "customer_segment_board",
            boards.segment_totals(customers.join(regions, "customerId")),
        )

    run_concurrently(
        spark,
        write_customer_tables,
        partial(
            write_table,
            "fraud_alert_board",
            boards.fraud_alert_board(txn, policies.fraud),
        ),
        partial(
            write_table,
            "risk_compliance_board",
            boards.risk_compliance_board(txn, policies.risk),
        ),
        lambda: write_table(
            "account_degrees",
            account_degrees(write_table("account_edges", account_edges(txn))),
        ),
    )
    version_log = _version_log(spark, at)
    version = max(version_log.batch_ids(), default=0) + 1
    version_log.write(
        version,
        create_single_row_df(
            spark, edition=lit(relative_path), as_of_step=lit(edition.as_of_step)
        ),
    )
    log.info(
        "Published version %d of the dashboards, as of step %d.",
        version,
        edition.as_of_step,
    )

    outputs = {
        table: (edition.table(table), column) for table, column in TABLES.items()
    }
    return control_totals({"history": (txn, "amount"), **outputs}).withColumn(
        "as_of_step", lit(edition.as_of_step)
    )


def _version_log(spark: SparkSession, at: Locations) -> BatchLog:
    return BatchLog(
        spark, f"{at.path('dashboards')}/versions", "edition string, as_of_step int"
    )
