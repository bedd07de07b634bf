"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is rare
when one side is aggregated or cached. These joins salt hot keys explicitly: a hot key's fact rows are spread
across salt buckets, and its lookup row is replicated to each bucket. Other keys are unaffected.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerloom.plans.scratch import MaterializedTable
from ledgerloom.session import shuffle_partitions

ROWS_PER_SALT_SETTING = "spark.ledgerloom.laneRows"
BROADCAST_ROWS_SETTING = "spark.ledgerloom.broadcastRows"
DEFAULT_ROWS_PER_SALT = 100_000
DEFAULT_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 10 * 2**20

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
SAMPLES_PER_SALT = 100
SALT_COLUMN = "_lane"


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the target salt bucket size: the number of rows of one key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def fits_broadcast(table: MaterializedTable) -> bool:
    """Return whether the table's row count and size in storage are both within the broadcast thresholds."""
    max_rows = int(
        table.rows.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
    )
    return table.count <= max_rows and table.folder.size() <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class HotKeys:
    """Join key values too frequent for one task. `lanes` maps each value's 64-bit hash to its salt bucket count.

    Bucket counts only affect how rows are partitioned, never the join result.
    """

    keys: tuple[str, ...]
    lanes: Mapping[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling in one scan, which is skipped if `row_count` is too low for any key to be hot."""
        rows_per_salt = get_rows_per_salt(rows.sparkSession)
        if row_count is not None and row_count <= rows_per_salt:
            return cls(tuple(keys), {})
        samples_per_salt = min(SAMPLES_PER_SALT, rows_per_salt)
        sample_counts = (
            rows.sample(samples_per_salt / rows_per_salt, seed=0)
            .groupBy(*keys)
            .agg(F.count("*").alias("_seen"))
        )
        return cls.of_loads(sample_counts, keys, col("_seen") / samples_per_salt)

    @classmethod
    def of_loads(
        cls, key_stats: DataFrame, keys: Sequence[str], load: Column
    ) -> "HotKeys":
        """Derive salt bucket counts from one row per key, where `load` is the number of tasks the key needs."""
        loads = key_stats.select(
            xxhash64(*keys).alias("key"), load.alias("load")
        ).filter(col("load") > 1)
        top_keys = loads.orderBy(desc("load"), "key").take(MAX_HOT_KEYS)
        max_buckets = 4 * shuffle_partitions(key_stats.sparkSession)
        return cls(
            tuple(keys),
            {
                key_hash: min(math.ceil(key_load), max_buckets)
                for key_hash, key_load in top_keys
            },
        )

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SALT_COLUMN] if self.lanes else list(self.keys)

    def lane_count(self, key_values: Sequence[Column | str] | None = None) -> Column:
        """Return the salt bucket count for `key_values` (the row's key by default), or 1 if the key is not hot."""
        if not self.lanes:
            return lit(1)
        key_hash = xxhash64(*(key_values or self.keys))
        bucket_counts = expr(
            "map({})".format(
                ", ".join(
                    f"{hot_hash}L, {count}" for hot_hash, count in self.lanes.items()
                )
            )
        )
        return when(key_hash.isin(*self.lanes), bucket_counts[key_hash]).otherwise(1)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt depends on the row's values and input partition ID, never on row order, so it is deterministic
        across task retries and still spreads identical rows from different partitions.
        """
        if not self.lanes:
            return rows
        hashable_columns = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return rows.withColumn(
            SALT_COLUMN,
            pmod(F.hash(*hashable_columns, spark_partition_id()), self.lane_count()),
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self.lanes:
            return rows
        return rows.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self.lane_count() - 1))
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the skewed `facts` to a `lookup` with few rows per key. `how` is inner, left, semi or anti."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"a {how} join would repeat unmatched lookup rows once per lane"
            )
        return (
            self.scatter(facts)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(SALT_COLUMN)
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fact_count: int | None = None,
) -> DataFrame:
    """Join with salting on hot keys. `facts` may be scanned twice, so it should be cheap to read."""
    return HotKeys.find(facts, keys, fact_count).join(facts, lookup, how)


def lookup_join(
    facts: DataFrame,
    lookup: MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    fact_counts: Column | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, and a salted shuffle join otherwise.

    If the lookup has a column of fact row counts per key, pass it as `fact_counts` to skip sampling for hot keys.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup.rows), list(keys), how)
    if fact_counts is None:
        return salted_join(facts, lookup.rows, keys, how)
    hot_keys = HotKeys.of_loads(
        lookup.rows, keys, fact_counts / get_rows_per_salt(facts.sparkSession)
    )
    return hot_keys.join(facts, lookup.rows, how)
