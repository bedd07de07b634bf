"""Topics backed by Kafka, or by Parquet files when no broker is available. Both return `MESSAGE_SCHEMA` rows."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    unix_micros,
)

from ledgerloom.plans.scratch import observe_metrics
from ledgerloom.plans.splits import repartition_if_small
from ledgerloom.schema import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from ledgerloom.storage import Folder, OwnedFolder

EARLIEST = "earliest"
LATEST = "latest"

# Messages per micro-batch when rate limiting is requested without an explicit limit.
DEFAULT_MAX_MESSAGES = 500

# Producer settings: wait for all replicas, retry, and send compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "10",
    "kafka.batch.size": "32768",
    "kafka.compression.type": "gzip",
}


@dataclass(frozen=True)
class Subscription:
    """Consumer settings for a stream. `starting` is ignored once the checkpoint contains offsets."""

    checkpoint: str
    starting: str = EARLIEST
    max_messages: int | None = None

    def __post_init__(self) -> None:
        if self.starting not in (EARLIEST, LATEST):
            raise ValueError(
                f"starting must be {EARLIEST!r} or {LATEST!r}, not {self.starting!r}"
            )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs Spark's `spark-sql-kafka-0-10` package.

    Large topic partitions are split across tasks, each reading at most `messages_per_task` messages.
    """

    brokers: str
    name: str
    # May contain credentials, so it is excluded from the repr to keep them out of logs.
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_task: int = 1_000_000

    def read_options(self, subscription: Subscription | None = None) -> dict[str, str]:
        options = {
            **self._client_options(),
            "subscribe": self.name,
            "maxRecordsPerPartition": str(self.messages_per_task),
        }
        if subscription:
            options["startingOffsets"] = subscription.starting
            if subscription.max_messages:
                options["maxOffsetsPerTrigger"] = str(subscription.max_messages)
        return options

    def write_options(self) -> dict[str, str]:
        return {"topic": self.name, **PRODUCER_OPTIONS, **self._client_options()}

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(spark.read.load(format="kafka", **self.read_options()))

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.read_options(subscription))
        )

    def publish(self, records: DataFrame) -> int:
        """Publish `key`/`value` records and return the record count."""
        records, observation = observe_metrics(records.select("key", "value"))
        records.write.save(format="kafka", **self.write_options())
        return observation.get["count"]

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_time"),
            "key",
            "value",
        )

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.brokers, **self.client_settings}
        return {f"kafka.{name}": value for name, value in settings.items()}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Micro-batches read whole files, so rate-limited streams split them into chunks.

    Spark assigns files to tasks by size in bytes. Limiting the rows per file prevents a burst of duplicates, which
    compresses extremely well, from being parsed by a single task.
    """

    path: str
    messages_per_file: int = 100_000

    def file_options(self) -> dict[str, str]:
        """Return Parquet write options. Dictionary encoding is disabled because messages rarely repeat."""
        return {
            "maxRecordsPerFile": str(self.messages_per_file),
            "parquet.enable.dictionary": "false",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        Folder(spark, self.path).create()
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if subscription.max_messages:
            reader = reader.option(
                "maxFilesPerTrigger",
                max(1, subscription.max_messages // self.messages_per_file),
            )
        messages = reader.parquet(self.path)
        cutoff_micros = self._last_skipped_arrival(spark, subscription)
        return (
            messages
            if cutoff_micros is None
            else messages.filter(unix_micros("msg_time") > cutoff_micros)
        )

    def publish(self, records: DataFrame) -> int:
        """Append `key`/`value` records as a new topic partition and return the record count.

        Each partition has its own directory, so concurrent publishers never conflict. It is staged next to the
        topic and moved into place once fully written. Empty partitions are discarded.
        """
        partition_id = uuid.uuid4().int >> 65
        messages = records.select(
            lit(partition_id).cast("long").alias("msg_partition"),
            monotonically_increasing_id().alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "key",
            "value",
        )
        staging_dir = OwnedFolder(
            records.sparkSession, f"{self.path}.pending-{partition_id}"
        )
        messages, observation = observe_metrics(messages)
        messages.write.options(**self.file_options()).parquet(staging_dir.uri())
        if observation.get["count"]:
            staging_dir.rename(f"{self.path}/{partition_id}")
        else:
            staging_dir.remove()
        return observation.get["count"]

    def _last_skipped_arrival(
        self, spark: SparkSession, subscription: Subscription
    ) -> int | None:
        """Return the `msg_time` cutoff (epoch microseconds) of a `LATEST` subscriber, stored with its checkpoint."""
        marker_path = f"{subscription.checkpoint}/joined"
        if not Folder(spark, marker_path).count("*.parquet"):
            if subscription.starting == EARLIEST or has_checkpoint_offsets(
                spark, subscription.checkpoint
            ):
                return None
            latest_arrival = self.read(spark).agg(
                F.max(unix_micros("msg_time")).alias("arrival")
            )
            latest_arrival.write.parquet(marker_path, mode="overwrite")
        return spark.read.parquet(marker_path).first()["arrival"]


Topic = KafkaTopic | FolderTopic


def read_captured_messages(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read messages stored as Parquet under `path`."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path, recursiveFileLookup=True)
    return repartition_if_small(
        messages, Folder(spark, path).size(), *MESSAGE_ID_COLUMNS
    )


def has_checkpoint_offsets(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the checkpoint contains offsets, meaning at least one micro-batch has started."""
    return Folder(spark, checkpoint).count("offsets/[0-9]*") > 0
