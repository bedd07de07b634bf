"""Replay a captured topic through a streaming job to rebuild its output or test a rule change."""

import math
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.clock import utc_day
from ledgerloom.locations import RAW_TOPIC
from ledgerloom.plans.scratch import observe_metrics
from ledgerloom.session import shuffle_partitions, run_concurrently
from ledgerloom.sources.topics import EARLIEST, FolderTopic
from ledgerloom.storage import Folder, OwnedFolder
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.settings import (
    NO_EMPTY_BATCHES_CONF,
    NO_ARTIFACT_ISOLATION_CONF,
    IN_MEMORY_STATE_CONF,
)

# Each state partition adds a commit per batch, so small captures use one partition per this many messages.
MESSAGES_PER_STATE_PARTITION = 25_000
# Up to this many messages per state partition, the state is guaranteed to fit in executor memory.
MAX_IN_MEMORY_MESSAGES = 250_000


def replay(messages_df: DataFrame, job: StreamJob, batches: int | None = None) -> None:
    """Publish captured messages to the job's folder topic in order of UTC arrival date.

    Each date is one batch by default. If `batches` is set, dates are grouped into at most that many batches.
    The job resumes from its checkpoint for each batch and then stops, simulating scheduled runs.
    """
    spark, topic = job.spark, _get_replay_topic(job)
    replay_id = f"replay-{uuid.uuid4().hex}"
    staging_dir = OwnedFolder(spark, f"{topic.path}.{replay_id}")
    message_count, _ = run_concurrently(
        spark,
        lambda: _write_daily_partitions(messages_df, staging_dir, topic),
        job.prepare,
    )

    state_partitions = min(
        1 + message_count // MESSAGES_PER_STATE_PARTITION, shuffle_partitions(spark)
    )
    settings = NO_ARTIFACT_ISOLATION_CONF | (
        IN_MEMORY_STATE_CONF
        if message_count <= state_partitions * MAX_IN_MEMORY_MESSAGES
        else {}
    )
    days = sorted(int(path.rpartition("=")[2]) for path in staging_dir.glob("day=*"))
    days_per_batch = math.ceil(len(days) / batches) if batches and days else 1
    for start in range(0, max(len(days), 1), days_per_batch):
        for day in days[start : start + days_per_batch]:
            Folder(spark, f"{staging_dir.uri()}/day={day}").rename(
                f"{topic.path}/{replay_id}-{day}"
            )
        # Skip the no-data micro-batch if another batch follows, since that batch will finalize expired windows.
        batch_settings = (
            NO_EMPTY_BATCHES_CONF if start + days_per_batch < len(days) else {}
        )
        job.start_backlog(
            state_partitions=state_partitions, settings=settings | batch_settings
        ).awaitTermination()
    staging_dir.remove()


def replay_rate_limited(
    messages_df: DataFrame, job: StreamJob, max_messages: int
) -> None:
    """Publish captured messages as a single backlog and process it in batches of at most `max_messages`.

    The job is stopped after its first batch, partway through a topic file, then resumed to process the rest.
    """
    topic = _get_replay_topic(job)
    messages_df.write.options(**topic.file_options()).parquet(
        f"{topic.path}/replay-{uuid.uuid4().hex}"
    )
    first_run = job.start(
        interval="1 day", starting=EARLIEST, max_messages=max_messages
    )
    while first_run.isActive and first_run.lastProgress is None:
        time.sleep(0.05)
    first_run.stop()
    job.start_backlog(
        max_messages=max_messages, settings=NO_ARTIFACT_ISOLATION_CONF
    ).awaitTermination()


def _get_replay_topic(job: StreamJob) -> FolderTopic:
    topic = job.at.topic(RAW_TOPIC)
    if not isinstance(topic, FolderTopic):
        raise ValueError(
            "A replay needs locations without brokers, so that it cannot feed live consumers."
        )
    return topic


def _write_daily_partitions(
    messages_df: DataFrame, folder: Folder, topic: FolderTopic
) -> int:
    """Write the messages as topic files, one `day=N` partition per date, and return the message count."""
    observed_df, observation = observe_metrics(
        messages_df.withColumn("day", utc_day(col("msg_time")))
    )
    observed_df.write.options(**topic.file_options()).parquet(
        folder.uri(), partitionBy="day"
    )
    return observation.get["count"]
