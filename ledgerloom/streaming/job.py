"""Base classes for streaming jobs, covering subscription, decoding, checkpointing and triggers."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.locations import RAW_TOPIC, Locations
from ledgerloom.rules import Policies
from ledgerloom.schema import MESSAGE_ID_COLUMNS
from ledgerloom.session import listing_settings, using_settings
from ledgerloom.sources.messages import decode_transactions
from ledgerloom.sources.topics import EARLIEST, Subscription, has_checkpoint_offsets
from ledgerloom.storage import Folder
from ledgerloom.streaming.portions import Portions
from ledgerloom.streaming.progress import monitor_query
from ledgerloom.streaming.settings import (
    FILE_SOURCE_LOG_CONF,
    MOUNTED_CHECKPOINT_CONF,
    ROCKSDB_STATE_CONF,
)

# A query copies the session config at startup, so jobs with config overrides must start one at a time.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that stream from the raw topic to the path `Locations` resolves for the job's `name`."""

    name: str
    interval = "30 seconds"
    starting = EARLIEST
    output_mode = "append"
    stateful = False
    settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, at: Locations, policies: Policies = Policies()
    ):
        self.spark = spark
        self.at = at
        self.policies = policies
        self.path = at.path(self.name)
        self.checkpoint = at.checkpoint(self.name)
        self._plans: dict[Subscription, DataFrame] = {}

    def start(
        self,
        interval: str | None = None,
        starting: str | None = None,
        max_messages: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch of at most `max_messages` every `interval`.

        Stateful jobs split their state into `state_partitions`, which defaults to the session's shuffle partitions.
        Both `state_partitions` and `starting` are fixed by the first run against a checkpoint.
        """
        subscription = Subscription(
            self.checkpoint, starting or self.starting, max_messages
        )
        return self._start(
            subscription, state_partitions, {}, processingTime=interval or self.interval
        )

    def start_backlog(
        self,
        starting: str | None = None,
        max_messages: int | None = None,
        state_partitions: int | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Process all available messages and then stop. Defaults to a single batch from the earliest offset.

        `settings` apply to this run only, and the job's own settings take precedence.
        """
        subscription = Subscription(self.checkpoint, starting or EARLIEST, max_messages)
        return self._start(
            subscription, state_partitions, settings or {}, availableNow=True
        )

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process the backlog to completion and return `result()`."""
        monitor_query(self.start_backlog(state_partitions=state_partitions), self.name)
        return self.result()

    def prepare(self) -> None:
        """Initialize any storage the job needs before its first batch. Called on every start."""
        Folder(self.spark, self.path).create()

    def watched_types(self) -> Sequence[str]:
        """Return the transaction types the job needs (empty means all). Other types may be decoded as nulls."""
        return ()

    @abstractmethod
    def transform(self, transactions: DataFrame) -> DataFrame:
        """Build the streaming plan from decoded messages, which include their partition, offset and `msg_time`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink. Defaults to Spark's Parquet sink, whose commit log guarantees exactly-once output."""
        return writer.format("parquet").option("path", self.path)

    def _start(
        self,
        subscription: Subscription,
        state_partitions: int | None,
        settings: Mapping[str, str],
        **trigger: object,
    ) -> StreamingQuery:
        self._refuse_foreign_output()
        self.prepare()
        chunker = Portions.if_needed(self.spark, self.at.topic(RAW_TOPIC), subscription)
        if chunker:
            chunker.cut_waiting()
            settings = {
                **FILE_SOURCE_LOG_CONF,
                **listing_settings(self.spark),
                **settings,
            }
        writer = (
            self._plan(subscription, chunker)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        settings = {
            **self._storage_settings(state_partitions),
            **settings,
            **self.settings,
        }
        with _START_LOCK, using_settings(self.spark, settings):
            query = self.sink(
                writer.option("checkpointLocation", self.checkpoint)
            ).start()
            # File sources read the original session's config shortly after startup, so wait before restoring it.
            while (
                chunker
                and query.isActive
                and query.status["message"].startswith("Initializing")
            ):
                time.sleep(0.01)
        if chunker and "processingTime" in trigger:
            chunker.keep_cutting(query)
        return query

    def _storage_settings(self, state_partitions: int | None) -> dict[str, str]:
        settings = dict(ROCKSDB_STATE_CONF) if self.stateful else {}
        if self.stateful and state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        if Folder(self.spark, self.checkpoint).is_mounted():
            settings |= MOUNTED_CHECKPOINT_CONF
        return settings

    def _plan(self, subscription: Subscription, chunker: Portions | None) -> DataFrame:
        """Return the streaming plan, built once per subscription and reused when the job resumes."""
        if subscription not in self._plans:
            topic = self.at.topic(RAW_TOPIC)
            messages = (
                chunker.subscribe()
                if chunker
                else topic.subscribe(self.spark, subscription)
            )
            transactions = decode_transactions(
                messages, [*MESSAGE_ID_COLUMNS, "msg_time"], self.watched_types()
            )
            self._plans[subscription] = self.transform(transactions)
        return self._plans[subscription]

    def _refuse_foreign_output(self) -> None:
        """Reject existing output on a new checkpoint: batch IDs restart, so new batches would look like replays."""
        batch_glob = "{batch_id=[0-9]*,*/batch_id=[0-9]*,_spark_metadata/[0-9]*}"
        if not has_checkpoint_offsets(self.spark, self.checkpoint) and Folder(
            self.spark, self.path
        ).count(batch_glob):
            raise RuntimeError(
                f"{self.path} holds batches that the checkpoint {self.checkpoint} does not know."
            )


class ForeachBatchJob(StreamJob):
    """Base class for jobs that write via `foreachBatch`. After a crash, a batch is replayed with the same ID."""

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch of `transform` output."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.handle)
