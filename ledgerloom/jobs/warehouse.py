"""Star schema for the dashboards: a transaction fact table and an account dimension with stable surrogate keys."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.locations import Locations
from ledgerloom.plans.ordering import with_row_numbers
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import lookup_join
from ledgerloom.schema import TRANSACTION_SCHEMA
from ledgerloom.sources.batch_log import BatchLog

log = logging.getLogger(__name__)

# Maps each account name column to its foreign key in the fact table and its count column in the account dimension.
ACCOUNT_ROLE_COLUMNS = {
    "nameOrig": ("sender_key", "sent_count"),
    "nameDest": ("receiver_key", "received_count"),
}
FACT_SCHEMA = StructType(
    [
        (
            StructField(ACCOUNT_ROLE_COLUMNS[field.name][0], LongType())
            if field.name in ACCOUNT_ROLE_COLUMNS
            else field
        )
        for field in TRANSACTION_SCHEMA
    ]
)
ACCOUNT_SCHEMA = (
    "account string, account_key long, first_load int, has_profile boolean, segment string, region string, "
    "sent_count long, received_count long"
)


class Warehouse:
    """A star schema where each numbered load writes a batch of facts, then a new version of the account dimension.

    Writing the dimension commits the load. Until then, its facts are invisible to readers and a retry overwrites them.
    """

    def __init__(self, spark: SparkSession, at: Locations):
        self._facts = BatchLog(spark, f"{at.path('warehouse')}/facts", FACT_SCHEMA)
        self._accounts = BatchLog(
            spark, f"{at.path('warehouse')}/accounts", ACCOUNT_SCHEMA
        )

    def accounts(self) -> DataFrame:
        """Return one row per account seen in any profile or transaction so far."""
        return self._accounts.read_batches(self._accounts.batch_ids()[-1:])

    def facts(self) -> DataFrame:
        """Return one row per loaded transaction, with `sender_key` and `receiver_key`. Null names get null keys."""
        return self._facts.read_batches(self._accounts.batch_ids())

    def load(self, load_no: int, txn: DataFrame, profiles: DataFrame) -> None:
        """Append `txn` to the fact table and upsert accounts and their `profiles`. Skip loads already committed."""
        committed_loads = self._accounts.batch_ids()
        if load_no in committed_loads:
            log.info("Load %d is complete already.", load_no)
            return
        if load_no < max(committed_loads, default=1):
            raise ValueError(
                f"Loads are numbered upwards from 1; {load_no} cannot follow {committed_loads[-1:]}."
            )

        merged = save(
            self.accounts().join(
                _compute_account_deltas(txn, profiles), "account", "full"
            ),
            last=F.max("account_key"),
        )
        new_accounts = with_row_numbers(
            merged.rows.filter(isnull("account_key")), "account"
        )
        surrogate_key = col("row_no") + (merged.metrics["last"] or 0) + 1
        inserts = new_accounts.rows.withColumns(
            {"account_key": surrogate_key, "first_load": lit(load_no)}
        ).drop("row_no")
        accounts = merged.rows.filter(isnotnull("account_key")).unionByName(inserts)

        facts, delta = txn, col("new")
        for name_col, (key_col, count_col) in ACCOUNT_ROLE_COLUMNS.items():
            key_lookup = (
                accounts.filter(delta[count_col] > 0)
                .select("account", "account_key", delta[count_col])
                .toDF(name_col, key_col, count_col)
            )
            facts = lookup_join(
                facts, save(key_lookup), [name_col], "left", fact_counts=col(count_col)
            )
        self._facts.write(load_no, facts)

        has_profile = coalesce(delta["has_profile"], lit(False))
        profile_updates = {
            name: when(has_profile, delta[name]).otherwise(col(name))
            for name in ("segment", "region")
        }
        count_updates = {
            count_col: zeroifnull(count_col) + zeroifnull(delta[count_col])
            for _, count_col in ACCOUNT_ROLE_COLUMNS.values()
        }
        updates = {
            "has_profile": greatest(has_profile, "has_profile"),
            **profile_updates,
            **count_updates,
        }
        self._accounts.write(load_no, accounts.withColumns(updates))
        log.info("Load %d added %d accounts.", load_no, new_accounts.count)


def _compute_account_deltas(txn: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a `new` struct per `account` with this load's transaction counts and profile attributes, if any."""
    count_exprs = [
        count_if(col("role") == role).alias(count_col)
        for role, (_, count_col) in enumerate(ACCOUNT_ROLE_COLUMNS.values())
    ]
    txn_counts = (
        txn.select(posexplode(array(*ACCOUNT_ROLE_COLUMNS)).alias("role", "account"))
        .dropna()
        .groupBy("account")
        .agg(*count_exprs)
    )
    profile_attributes = profiles.select(
        col("customerId").alias("account"),
        lit(True).alias("has_profile"),
        "segment",
        "address.region",
    )
    deltas = txn_counts.join(profile_attributes, "account", "full")
    return deltas.select(
        "account", struct(*deltas.drop("account").columns).alias("new")
    )
