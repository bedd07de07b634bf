"""Enforce a maximum micro-batch size for folder topics, since Spark's file source only reads whole files."""

import logging
import threading
import time
import uuid

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.ordering import with_row_numbers, with_running_max
from ledgerloom.plans.scratch import save
from ledgerloom.schema import MESSAGE_ID_COLUMNS
from ledgerloom.session import listing_settings, parallelism, using_settings
from ledgerloom.sources.topics import (
    FolderTopic,
    Subscription,
    Topic,
    has_checkpoint_offsets,
)
from ledgerloom.storage import Folder, OwnedFolder

log = logging.getLogger(__name__)

POLL_SECONDS = 2

# Prevent a stopped stream's background split from overlapping with a split started after a restart.
_SPLIT_LOCK = threading.Lock()


class Portions:
    """A per-subscriber copy of a folder topic, split into chunks of at most `max_messages`, one file per micro-batch.

    Chunks follow arrival order while preserving offset order within each partition. They are stored under the
    subscriber's checkpoint, so it can stop and resume at any chunk boundary.
    """

    def __init__(
        self, spark: SparkSession, topic: FolderTopic, subscription: Subscription
    ):
        self._spark, self._source = spark, topic
        self._cutting = Subscription(
            f"{subscription.checkpoint}/cutting", subscription.starting
        )
        chunk_size = subscription.max_messages or topic.messages_per_file
        self._copy = FolderTopic(f"{subscription.checkpoint}/portions", chunk_size)
        self._reading = Subscription(subscription.checkpoint, max_messages=chunk_size)

    @classmethod
    def if_needed(
        cls, spark: SparkSession, topic: Topic, subscription: Subscription
    ) -> "Portions | None":
        """Return an instance if chunking is needed. An existing checkpoint cannot switch chunking on or off."""
        if not isinstance(topic, FolderTopic):
            return None
        has_chunks = Folder(spark, f"{subscription.checkpoint}/portions").exists()
        if (
            subscription.max_messages
            and not has_chunks
            and has_checkpoint_offsets(spark, subscription.checkpoint)
        ):
            raise ValueError(
                f"{subscription.checkpoint} began without a cap, and counts whole files of the topic."
            )
        return (
            cls(spark, topic, subscription)
            if subscription.max_messages or has_chunks
            else None
        )

    def subscribe(self) -> DataFrame:
        with using_settings(self._spark, listing_settings(self._spark)):
            return self._copy.subscribe(self._spark, self._reading)

    def cut_waiting(self) -> None:
        """Split the files added to the topic since the last call into chunks."""
        writer = self._source.subscribe(
            self._spark, self._cutting
        ).writeStream.foreachBatch(self._cut)
        with _SPLIT_LOCK:
            writer.trigger(availableNow=True).start(
                checkpointLocation=self._cutting.checkpoint
            ).awaitTermination()

    def keep_cutting(self, query: StreamingQuery) -> None:
        """Split new files in the background while `query` is active. On failure, stop it so it does not stall."""

        def poll_and_split() -> None:
            try:
                time.sleep(POLL_SECONDS)
                while query.isActive:
                    self.cut_waiting()
                    time.sleep(POLL_SECONDS)
            except Exception:
                log.exception(
                    "Could not cut the messages of %s into portions.", self._source.path
                )
                query.stop()

        InheritableThread(poll_and_split, session=self._spark, daemon=True).start()

    def _cut(self, batch_df: DataFrame, batch_id: int) -> None:
        target_path = f"{self._copy.path}/{batch_id}"
        if Folder(self._spark, target_path).exists():
            return
        messages = save(batch_df)
        due_time_df = with_running_max(
            messages.rows,
            "due",
            value="msg_time",
            position="msg_offset",
            by=["msg_partition"],
        )
        numbered = with_row_numbers(due_time_df, "due", *MESSAGE_ID_COLUMNS)
        chunk_col = expr(f"row_no div {self._copy.messages_per_file}").alias("portion")
        chunked_df = numbered.rows.select(*batch_df.columns, chunk_col).repartition(
            parallelism(self._spark), "portion"
        )
        staging_dir = OwnedFolder(
            self._spark, f"{self._copy.path}.pending-{uuid.uuid4().hex}"
        )
        options = self._copy.file_options() | staging_dir.parquet_options()
        chunked_df.write.options(**options).parquet(
            staging_dir.uri(), partitionBy="portion"
        )
        self._date_in_order(staging_dir)
        staging_dir.rename(target_path)
        for table in (messages, numbered):
            table.discard()

    def _date_in_order(self, folder: Folder) -> None:
        """Set chunk modification times one millisecond apart, since Spark reads files in modification time order."""
        start_ms = time.time_ns() // 10**6
        num_chunks = folder.count("portion=*")
        for chunk_id in range(num_chunks):
            for file in folder.glob(f"portion={chunk_id}/*.parquet"):
                Folder(self._spark, file).set_modified(start_ms + chunk_id)
        time.sleep(max((start_ms + num_chunks) / 1000 - time.time(), 0))
