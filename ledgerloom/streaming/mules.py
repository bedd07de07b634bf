"""Money mule detection: a transfer into an account, soon followed by a cash-out of the same amount from it."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, when

from ledgerloom.functions.clock import step_to_day, step_as_long
from ledgerloom.functions.measures import is_type, all_not_null
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import HotKeys
from ledgerloom.rules import DAY_STEPS
from ledgerloom.schema import CASH_OUT, MESSAGE_ID_COLUMNS, TRANSFER
from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.results import read_partitions, overwrite_partitions
from ledgerloom.streaming.job import ForeachBatchJob

PAIR_SCHEMA = (
    "transfer_partition long, transfer_offset long, cash_out_partition long, cash_out_offset long, "
    "source_account string, via_account string, amount double, transfer_step int, cash_out_step int"
)
PAIR_JOIN_KEYS = ("via_account", "amount")


class MuleStream(ForeachBatchJob):
    """Writes each pair of a transfer and a matching cash-out 0 to 24 steps later, regardless of arrival order.

    Both legs are stored partitioned by event day, and each batch is joined only to the relevant partitions. This
    matches arbitrarily late legs without a state store. A pair is written by the batch in which its last leg arrives.

    The join key is account, amount and day, so a high-volume account is distributed by amount. Any remaining hot
    keys are salted on both sides so that each pair matches exactly once.
    """

    name = "mule_pairs"
    interval = "5 minutes"

    @cached_property
    def pairs(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/pairs", PAIR_SCHEMA)

    def watched_types(self) -> Sequence[str]:
        return TRANSFER, CASH_OUT

    def transform(self, transactions: DataFrame) -> DataFrame:
        via_account = when(is_type(TRANSFER), col("nameDest")).when(
            is_type(CASH_OUT), col("nameOrig")
        )
        legs = transactions.withColumns(
            {"via_account": via_account, "day": step_to_day(col("step"))}
        ).filter(all_not_null(*PAIR_JOIN_KEYS, "step"))
        return legs.select(
            *MESSAGE_ID_COLUMNS, "type", "step", "nameOrig", *PAIR_JOIN_KEYS, "day"
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        legs_path, day = f"{self.path}/legs", col("day")
        new_legs = save(batch_df.withColumn("batch_id", lit(batch_id).cast("long")))
        overwrite_partitions(new_legs.rows, legs_path, "day", "batch_id")
        candidate_days = new_legs.rows.select(
            explode(array(day, when(is_type(TRANSFER), day + 1).otherwise(day - 1)))
        )
        candidate_legs = read_partitions(
            legs_path, new_legs.rows.schema, candidate_days.toDF("day")
        )
        previous_legs = candidate_legs.filter(col("batch_id") < batch_id)
        hot_keys = HotKeys.find(candidate_legs, ["type", *PAIR_JOIN_KEYS])
        self.pairs.write(
            batch_id,
            _join_legs(new_legs.rows, candidate_legs, hot_keys).unionByName(
                _join_legs(previous_legs, new_legs.rows, hot_keys)
            ),
        )
        new_legs.discard()

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch_id")


def _join_legs(
    transfer_side: DataFrame, cash_out_side: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    transfers = _salt_legs(transfer_side, TRANSFER, hot_keys).withColumn(
        "day", explode(array("day", col("day") + 1))
    )
    cash_outs = _salt_legs(cash_out_side, CASH_OUT, hot_keys).drop("source_account")
    pairs = transfers.join(
        cash_outs, [*PAIR_JOIN_KEYS, "day", "transfer_lane", "cash_out_lane"]
    )
    return pairs.filter(
        (step_as_long("cash_out_step") - col("transfer_step")).between(0, DAY_STEPS)
    )


def _salt_legs(legs: DataFrame, leg_type: str, hot_keys: HotKeys) -> DataFrame:
    """Hash each leg of `leg_type` to one salt bucket and replicate it across all of the other type's buckets."""
    other_type = CASH_OUT if leg_type == TRANSFER else TRANSFER
    prefix = leg_type.lower()
    num_buckets, num_other_buckets = (
        hot_keys.lane_count([lit(txn_type), *PAIR_JOIN_KEYS])
        for txn_type in (leg_type, other_type)
    )
    return legs.filter(is_type(leg_type)).select(
        *PAIR_JOIN_KEYS,
        "day",
        pmod(F.hash(*MESSAGE_ID_COLUMNS), num_buckets).alias(f"{prefix}_lane"),
        explode(sequence(lit(0), num_other_buckets - 1)).alias(
            f"{other_type.lower()}_lane"
        ),
        col("msg_partition").alias(f"{prefix}_partition"),
        col("msg_offset").alias(f"{prefix}_offset"),
        col("step").alias(f"{prefix}_step"),
        col("nameOrig").alias("source_account"),
    )
