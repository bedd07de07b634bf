"""Incremental Parquet tables with idempotent batch writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.plans.scratch import observe_metrics
from ledgerloom.session import listing_settings, using_settings
from ledgerloom.storage import Folder, OwnedFolder

# Batch ID reserved for a table's initial state, before its first batch.
SEED_BATCH_ID = -1


class BatchLog:
    """A table with one `batch_id=N` partition per batch. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: dict[int, OwnedFolder] = {}

    def write(self, batch_id: int, rows: DataFrame, temporary: bool = False) -> None:
        """Write a batch. A `temporary` batch can be deleted later by `expire`."""
        path = self._folder(batch_id)
        if temporary and not Folder(self.spark, path).exists():
            self._written[batch_id] = OwnedFolder(self.spark, path)
        writer = rows.select(*self.schema.fieldNames()).write.mode("overwrite")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)

    def write_if_any(self, batch_id: int, rows: DataFrame) -> int:
        """Write a batch and return its row count. An empty batch leaves no new partition directory."""
        path = self._folder(batch_id)
        new_folder = (
            None if Folder(self.spark, path).exists() else OwnedFolder(self.spark, path)
        )
        rows, observation = observe_metrics(rows)
        self.write(batch_id, rows)
        if new_folder and not observation.get["count"]:
            new_folder.remove()
        return observation.get["count"]

    def batch_ids(self) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        success_markers = Folder(self.spark, self.path).glob("batch_id=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch_id="))
            for marker in success_markers
        )

    def read(self) -> DataFrame:
        """Read all rows, with `batch_id` as the first column."""
        Folder(self.spark, self.path).create()
        schema = StructType([StructField("batch_id", LongType()), *self.schema])
        with using_settings(self.spark, listing_settings(self.spark)):
            return (
                self.spark.read.schema(schema)
                .parquet(self.path)
                .select(*schema.fieldNames())
            )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def expire(self, before: int) -> None:
        """Delete this instance's temporary batches with IDs below `before`. Batches from other runs are kept."""
        for batch_id in [batch_id for batch_id in self._written if batch_id < before]:
            self._written.pop(batch_id).remove()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class RunningTotals:
    """Per-key running totals that apply each batch exactly once.

    The current state is the latest snapshot merged with all later increments, so the cost of adding a batch scales
    with the batch, not the table. Every `fold_every` batches, the increments are compacted into a new snapshot.
    `merge` aggregates its input to one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 32,
    ):
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema)
        self._increments = BatchLog(spark, f"{path}/increments", schema)
        self._merge = merge
        self._fold_every = fold_every

    def last_batch_id(self) -> int | None:
        """Return the last applied batch ID: `SEED_BATCH_ID` if only seeded, or None before seeding."""
        return max(
            self._snapshots.batch_ids() + self._increments.batch_ids(), default=None
        )

    def seed(self, totals_df: DataFrame) -> None:
        self._snapshots.write(SEED_BATCH_ID, totals_df)

    def add(self, batch_id: int, increment_df: DataFrame) -> None:
        """Upsert an increment into the totals, unless this batch has already been applied."""
        if batch_id <= self.last_batch_id():
            return
        snapshot_id, pending_ids = self._current()
        if len(pending_ids) + 1 < self._fold_every:
            self._increments.write(batch_id, increment_df, temporary=True)
            return
        self._snapshots.write(
            batch_id,
            self._merge(self.parts().unionByName(increment_df)),
            temporary=True,
        )
        # Retain the previous version until the next compaction, as readers may still be using it.
        self._snapshots.expire(before=snapshot_id)
        self._increments.expire(before=snapshot_id)

    def parts(self) -> DataFrame:
        """Return the unmerged union of the snapshot and its increments, for callers that aggregate it anyway."""
        snapshot_id, pending_ids = self._current()
        snapshot_df = self._snapshots.read_batches([snapshot_id])
        return (
            snapshot_df.unionByName(self._increments.read_batches(pending_ids))
            if pending_ids
            else snapshot_df
        )

    def read(self) -> DataFrame:
        _, pending_ids = self._current()
        return self._merge(self.parts()) if pending_ids else self.parts()

    def _current(self) -> tuple[int, list[int]]:
        snapshot_ids = self._snapshots.batch_ids()
        if not snapshot_ids:
            raise FileNotFoundError(
                f"No totals have been stored in {self._snapshots.path} yet."
            )
        return snapshot_ids[-1], [
            batch_id
            for batch_id in self._increments.batch_ids()
            if batch_id > snapshot_ids[-1]
        ]
