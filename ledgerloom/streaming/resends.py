"""Deduplicate transactions that producer retries publish to the topic more than once."""

from pyspark.sql import DataFrame

from ledgerloom.functions.measures import all_not_null
from ledgerloom.operators.quality import missing_from_history
from ledgerloom.plans.scratch import save
from ledgerloom.schema import FIELDS, TRANSACTION_SCHEMA
from ledgerloom.sources.history import read_history, write_history
from ledgerloom.sources.results import read_partitions
from ledgerloom.streaming.job import ForeachBatchJob


class UniqueTransactionStream(ForeachBatchJob):
    """Writes the first occurrence of each transaction with a non-null step and drops duplicates.

    Each batch is deduplicated against the existing output, reading only the partitions for the batch's steps.
    This detects duplicates however late they arrive, makes batch replays idempotent, and needs no state store.
    """

    name = "unique_transactions"
    interval = "5 minutes"

    def transform(self, txn_df: DataFrame) -> DataFrame:
        return txn_df.filter(all_not_null("step")).select(*FIELDS)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = save(batch_df)
        existing_df = read_partitions(
            self.path, TRANSACTION_SCHEMA, incoming.rows.select("step")
        )
        write_history(
            missing_from_history(incoming.rows, existing_df), self.path, mode="append"
        )
        incoming.discard()

    def result(self) -> DataFrame:
        return read_history(self.spark, self.path)
