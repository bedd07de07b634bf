"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job and has a known size,
which downstream joins can use to choose a strategy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.storage import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Stack of active `discarding_saved` scopes, each tracking the directories it still has to clean up.
_active_scopes: list[set[OwnedFolder]] = []


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. Paths are grouped by application ID, so old ones are easy to expire."""
    return f"{get_checkpoint_root(spark)}/ledgerloom/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MaterializedTable:
    """A table in shared storage, with the row count and metrics collected during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: OwnedFolder

    def discard(self) -> None:
        """Delete the table's files. `rows` and any DataFrame derived from it must not be used afterwards."""
        self.folder.remove()
        for scope in _active_scopes:
            scope.discard(self.folder)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation that reports its `count` and `metrics` after the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count("*").alias("count"), *metric_columns),
        observation,
    )


def save(rows: DataFrame, /, **metrics: Column) -> MaterializedTable:
    """Materialize `rows` as Parquet in shared storage, computing the aggregate `metrics` in the same pass."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    folder = OwnedFolder(spark, path)
    if _active_scopes:
        _active_scopes[-1].add(folder)
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.options(**folder.parquet_options()).parquet(path)
    stats = dict(observation.get)
    return MaterializedTable(
        spark.read.schema(rows.schema).parquet(path), stats.pop("count"), stats, folder
    )


@contextmanager
def discarding_saved() -> Iterator[None]:
    """On exit, delete all tables saved by any thread during the `with` block. Write lasting results elsewhere."""
    _active_scopes.append(set())
    try:
        yield
    finally:
        for folder in _active_scopes.pop():
            folder.remove()
