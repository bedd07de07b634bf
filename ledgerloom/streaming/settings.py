"""Spark settings applied when streaming jobs start. Each query keeps its own copy, so other jobs are unaffected."""

# Keep state on executor disks so it can exceed available memory. Each batch uploads only a changelog
# to the checkpoint, from which another executor can recover the state.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Initializes faster than RocksDB. Use for state that is known to stay small.
IN_MEMORY_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
}

# To support chained stateful operators, Spark filters late rows using the previous batch's watermark. With this
# setting, a window stops accepting rows as soon as any earlier batch has advanced the watermark past its end.
SINGLE_STATEFUL_OPERATOR_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# Evict expired state in the next batch with data instead of running an extra no-data micro-batch.
NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# With artifact isolation, each query start gets its own class loader and recompiles all generated code.
NO_ARTIFACT_ISOLATION_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

# By default, the file source log is fully rewritten every ten batches, and entries from the last ten minutes are
# listed after each batch. Over thousands of small batches, both steadily increase the per-batch overhead.
FILE_SOURCE_LOG_CONF = {
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "0",
}

# A plain rename is atomic on a mounted disk, so avoid the default checkpoint manager, which shells out for each one.
MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
