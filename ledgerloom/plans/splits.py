"""Repartitioning to increase parallelism for tables that are small in storage but expensive to parse."""

import math

from pyspark.sql import DataFrame

# A table up to this size may be a single Parquet row group, which only one task can read.
SMALL_TABLE_BYTES = 256 * 2**20
BYTES_PER_TASK = 2**19


def repartition_if_small(
    rows: DataFrame, size_bytes: int, *partition_keys: str
) -> DataFrame:
    """Repartition a small table across the available cores. Large tables have enough splits and are not shuffled."""
    num_partitions = min(
        math.ceil(size_bytes / BYTES_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions, *partition_keys)
        if num_partitions > 1 and size_bytes <= SMALL_TABLE_BYTES
        else rows
    )
