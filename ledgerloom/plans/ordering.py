"""Global maxima, ranks and running totals computed without moving a whole table into a single partition."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from ledgerloom.plans.scratch import MaterializedTable, save

BLOCK_WIDTH = 2**16
# Number of low bits `monotonically_increasing_id` uses for the row index. The upper bits hold the partition ID.
ROW_BITS = 33


def with_maxima(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `largest` struct column with the global maximum of each of `columns`.

    Uses a single scalar subquery. If `rows` is an aggregate and `columns` covers all its measures, the subquery
    and the main query reuse the same shuffle exchanges, so the input is scanned once.
    """
    return rows.withColumn(
        "largest",
        rows.agg(struct(*[F.max(name).alias(name) for name in columns])).scalar(),
    )


def top_k_rows(rows: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank_no`. Each partition contributes only its local top `k`."""
    rank = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), *rows.columns)


def with_row_numbers(rows: DataFrame, *order_by: Column | str) -> MaterializedTable:
    """Materialize the rows in the given order and add a consecutive, 0-based `row_no`.

    Each task sorts and counts one range partition, and only the partition counts are collected to the driver.
    Ties are broken by input partition ID, so even large groups of identical rows span multiple partitions.
    """
    sorted_rows = rows.withColumn("row_no", spark_partition_id()).orderBy(
        *order_by, "row_no"
    )
    table = save(sorted_rows.withColumn("row_no", monotonically_increasing_id()))
    partition_id = shiftright("row_no", ROW_BITS).cast("int")
    row_index = col("row_no") % 2**ROW_BITS
    counts = dict(table.rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset_array = expr(
        "array({})".format(", ".join(f"{offset}L" for offset in offsets))
    )
    return replace(
        table,
        rows=table.rows.withColumn("row_no", offset_array[partition_id] + row_index),
    )


def with_running_sum(
    rows: DataFrame,
    name: str,
    value: str,
    position: str,
    by: Sequence[str] = (),
    width: float = BLOCK_WIDTH,
) -> DataFrame:
    """Add the inclusive running sum of `value` within each `by` group, ordered by `position`."""
    return _with_running_aggregate(
        rows,
        name,
        F.sum,
        lambda a, b: a + coalesce(b, lit(0)),
        value,
        position,
        by,
        width,
    )


def with_running_max(
    rows: DataFrame,
    name: str,
    value: str,
    position: str,
    by: Sequence[str] = (),
    width: float = BLOCK_WIDTH,
) -> DataFrame:
    """Add the inclusive running maximum of `value` within each `by` group, ordered by `position`."""
    return _with_running_aggregate(
        rows, name, F.max, greatest, value, position, by, width
    )


def _with_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value: str,
    position: str,
    by: Sequence[str],
    width: float,
) -> DataFrame:
    """Run a parallel prefix scan over blocks of `width` positions, combining each with the preceding blocks' totals.

    `rows` is read twice. `by` and `position` must not be null, and together should uniquely identify a row,
    which bounds the block size.
    """
    block_keys = [*by, "_block"]
    bucketed = rows.withColumn("_block", floor(col(position) / width))
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        bucketed.groupBy(*block_keys)
        .agg(aggregate(value).alias("_total"))
        .select(
            *block_keys, aggregate("_total").over(preceding_blocks).alias("_carried")
        )
    )
    local_agg = aggregate(value).over(Window.partitionBy(*block_keys).orderBy(position))
    return bucketed.join(prefix_totals, block_keys).select(
        *rows.columns, combine(local_agg, col("_carried")).alias(name)
    )
