"""DataFrame helpers for materialization, per-worker caching, pass-through columns and row ordering keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, shiftrightunsigned, xxhash64

from ledgerloom.plans.scratch import MaterializedTable, save
from ledgerloom.session import using_settings

Loaded = TypeVar("Loaded")

EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, /, **metrics: Column) -> MaterializedTable:
    """Write a DataFrame to shared storage and eagerly clean up its shuffle files."""
    with using_settings(df.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF):
        return save(df, **metrics)


def cache_per_worker(
    spark: SparkSession, loader: Callable[[], Loaded]
) -> Callable[[], Loaded]:
    """Cache the result of `loader` per Python worker, using a broadcast value that persists across its tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_load() -> Loaded:
        if not cache.value:
            cache.value.append(loader())
        return cache.value[0]

    return get_or_load


@dataclass(frozen=True)
class Carried:
    """A DataFrame whose pass-through columns are aliased to avoid name collisions with an operator's columns."""

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, *used_cols: str) -> "Carried":
        """Alias every column except `used_cols`."""
        aliases = [
            name if name in used_cols else f"_carried_{index}"
            for index, name in enumerate(df.columns)
        ]
        return cls(df.toDF(*aliases), df.columns)

    def restore(self, result: DataFrame, *added_cols: str) -> DataFrame:
        """Select the input columns still in `result` under their original names, followed by `added_cols`."""
        restored_cols = [
            col(alias).alias(name)
            for alias, name in zip(self.rows.columns, self.names)
            if alias in result.columns and name.lower() not in added_cols
        ]
        return result.select(*restored_cols, *added_cols)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a `Carried` DataFrame to break ties between rows with the same id."""
    return xxhash64(
        *[
            expr
            for name in df.columns
            for expr in (isnull(name), col(name).cast("string"))
        ]
    )


def document_rank() -> Column:
    """Return `doc_id`, or a value of at least 2**62 derived from the text hash if `doc_id` is null."""
    return coalesce(
        col("doc_id").cast("long"), shiftrightunsigned(xxhash64("text"), 2) + 2**62
    )
