"""Queries for the published dashboard tables and the underlying warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import dashboards
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.queries.customers import CUSTOMER_360_SQL, CUSTOMER_SEGMENT_BOARD_SQL
from ledgerloom.queries.dataset import (
    create_empty_locations,
    history,
    create_dataset_locations,
    messages,
    profiles,
)
from ledgerloom.queries.fraud import FRAUD_ALERT_BOARD_SQL
from ledgerloom.queries.intake import DROP_RESENT_MESSAGES_STREAM_SQL
from ledgerloom.queries.network import ACCOUNT_DEGREES_SQL, ACCOUNT_EDGES_SQL
from ledgerloom.queries.reports import RISK_COMPLIANCE_BOARD_SQL
from ledgerloom.sources.history import write_history
from ledgerloom.sources.messages import decode_transactions


def topic_to_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic messages into a copy of the history, publish the dashboards, and return control totals."""
    source_locations = create_dataset_locations(spark, data_dir)
    locations = replace(
        source_locations, overrides={"profiles": source_locations.profiles}
    )
    write_history(history(spark, data_dir), locations.history)
    return dashboards.topic_to_dashboards(spark, locations, messages(spark, data_dir))


_OUTPUTS = {
    "history": ("SELECT * FROM txn_history", "amount"),
    "fraud_alert_board": (FRAUD_ALERT_BOARD_SQL, "flagged_amount"),
    "customer_360": (CUSTOMER_360_SQL, "clv_score"),
    "customer_segment_board": (CUSTOMER_SEGMENT_BOARD_SQL, "dormant_count"),
    "risk_compliance_board": (RISK_COMPLIANCE_BOARD_SQL, "account_count"),
    "account_edges": (ACCOUNT_EDGES_SQL, "fraud_count"),
    "account_degrees": (ACCOUNT_DEGREES_SQL, "in_degree"),
}
_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}', count(*), coalesce(sum({column}), 0)::DOUBLE FROM ({sql})"
    for name, (sql, column) in _OUTPUTS.items()
)
TOPIC_TO_DASHBOARDS_SQL = f"""
WITH merged AS (FROM txn_history UNION ALL (({DROP_RESENT_MESSAGES_STREAM_SQL}) EXCEPT FROM txn_history))
FROM (
    WITH txn_history AS (FROM merged)
    SELECT *, (SELECT max(step) FROM merged) AS as_of_step
    FROM ({_TOTALS}) totals(output_name, row_count, control_total)
)
"""


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and then the topic messages into the warehouse, and return its account table."""
    warehouse = Warehouse(spark, create_empty_locations(spark))
    profiles_df = profiles(spark, data_dir)
    warehouse.load(1, history(spark, data_dir), profiles_df)
    warehouse.load(2, decode_transactions(messages(spark, data_dir)), profiles_df)
    return warehouse.accounts()
