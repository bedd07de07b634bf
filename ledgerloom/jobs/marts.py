"""Data marts for dashboards and graph tools."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.graph.edges import account_degrees, account_edges
from ledgerloom.locations import Locations
from ledgerloom.operators.customers import customer_360
from ledgerloom.rules import Policies
from ledgerloom.sources.history import read_history
from ledgerloom.sources.profiles import read_profiles
from ledgerloom.sources.results import overwrite_table


def build_customer_table(
    spark: SparkSession, locations: Locations, policies: Policies = Policies()
) -> DataFrame:
    """Overwrite the customer 360 table: profiles enriched with scores, fraud totals, dormancy and churn alerts."""
    customers = customer_360(
        read_profiles(spark, locations.profiles),
        read_history(spark, locations.history),
        policies,
    )
    return overwrite_table(customers, locations.path("customer_360"))


def build_edge_table(spark: SparkSession, locations: Locations) -> DataFrame:
    """Overwrite the edge table of the account graph."""
    return overwrite_table(
        account_edges(read_history(spark, locations.history)),
        locations.path("account_edges"),
    )


def build_account_table(
    spark: SparkSession, locations: Locations, edges: DataFrame | None = None
) -> DataFrame:
    """Overwrite the vertex table of the account graph. Passing materialized `edges` avoids a history scan."""
    if edges is None:
        edges = account_edges(read_history(spark, locations.history))
    return overwrite_table(account_degrees(edges), locations.path("account_degrees"))
