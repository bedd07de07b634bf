"""Ingest the raw topic into the transaction history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from ledgerloom.operators.periods import build_step_filter
from ledgerloom.plans.scratch import save
from ledgerloom.schema import ARCHIVE_SCHEMA, FIELDS, MESSAGE_ID_COLUMNS
from ledgerloom.sources.history import read_history, write_history
from ledgerloom.storage import Folder, OwnedFolder
from ledgerloom.streaming.job import ForeachBatchJob


class LandingStream(ForeachBatchJob):
    """Appends every message to the history exactly once, under its own step regardless of how late it arrives.

    Malformed messages are written as rows of nulls. Spark's file sink is not used because its commit log would
    hide files that CSV loads, merges and compaction write to the same directories. Instead, each row keeps its
    partition and offset, which are used to deduplicate a retried batch against the history.
    """

    name = "history"
    interval = "5 minutes"
    rows_per_file = 10_000
    _last_attempt: OwnedFolder | None = None

    def transform(self, transactions: DataFrame) -> DataFrame:
        return transactions.select(*FIELDS, *MESSAGE_ID_COLUMNS)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._is_first_attempt(batch_id):
            write_history(
                batch_df, self.path, mode="append", rows_per_file=self.rows_per_file
            )
            return
        transactions = save(batch_df)
        existing_rows = read_history(self.spark, self.path, ARCHIVE_SCHEMA).filter(
            build_step_filter(transactions.rows) | isnull("step")
        )
        missing_rows = transactions.rows.join(
            existing_rows, list(MESSAGE_ID_COLUMNS), "anti"
        ).select(*batch_df.columns)
        write_history(
            missing_rows, self.path, mode="append", rows_per_file=self.rows_per_file
        )
        transactions.discard()

    def result(self) -> DataFrame:
        return read_history(self.spark, self.path)

    def _is_first_attempt(self, batch_id: int) -> bool:
        """Create an attempt marker for this batch in the checkpoint directory. Return False if one already exists."""
        marker_path = f"{self.checkpoint}/attempts/{batch_id}"
        if Folder(self.spark, marker_path).exists():
            return False
        if self._last_attempt:
            self._last_attempt.remove()
        self._last_attempt = OwnedFolder(self.spark, marker_path)
        self._last_attempt.create()
        return True
