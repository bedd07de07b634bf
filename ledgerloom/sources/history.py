"""Read and write the transaction history: Parquet files, normally partitioned by step."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, regexp_extract
from pyspark.sql.types import StructType

from ledgerloom.schema import TRANSACTION_SCHEMA
from ledgerloom.session import listing_settings, using_settings
from ledgerloom.sources.swaps import complete_swaps
from ledgerloom.storage import Folder, OwnedFolder

ROWS_PER_FILE = 1_000_000


def read_history(
    spark: SparkSession, path: str, schema: StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    """Read the history with the column order and types of `schema`, regardless of its directory layout."""
    complete_swaps(spark, path)
    if is_partitioned_by_step(spark, path):
        return _read_step_partitions(spark, path, schema).select(*schema.fieldNames())
    # Recursive file lookup disables partition discovery, so steps in directory names must be parsed from the path.
    df = _read_recursive(spark, path, schema)
    if (
        Folder(spark, path).is_file()
        or df.filter(_step_from_path().isNotNull()).isEmpty()
    ):
        return df
    return df.withColumn("step", coalesce("step", _step_from_path()))


def is_partitioned_by_step(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory containing only `step=N` partitions, as written by `write_history`."""
    root = Folder(spark, path)
    return not root.is_file() and root.count("[^_.]*") == root.count("step=*")


def files_contain_steps(spark: SparkSession, path: str) -> bool:
    """Return whether every step can be read from the data files, without relying on partition directory names."""
    return (
        _read_recursive(spark, path, TRANSACTION_SCHEMA)
        .filter(_step_from_path().isNotNull() & isnull("step"))
        .isEmpty()
    )


def write_history(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write transactions partitioned by step; rows with a null step go to the default partition.

    Rebalancing writes one file for a typical step and splits a skewed step across many tasks. Small shuffle
    partitions are not coalesced, because the write cost is dominated by file count rather than data size.

    Spark's native appends share one temporary directory, which the first job to finish deletes. Here each append is
    written to its own hidden staging directory and then moved into place, so concurrent appends are safe.
    """
    if mode == "append":
        staging_dir = OwnedFolder(
            df.sparkSession, f"{path}/_pending-{uuid.uuid4().hex}"
        )
        try:
            write_history(df, staging_dir.uri(), rows_per_file=rows_per_file)
            staging_dir.merge_into(path)
        finally:
            staging_dir.remove()
        return
    writer = df.hint("rebalance", "step").write.options(
        **file_options(df.sparkSession, path, rows_per_file)
    )
    with using_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        writer.parquet(path, mode=mode, partitionBy="step")


def file_options(
    spark: SparkSession, path: str, rows_per_file: int
) -> dict[str, object]:
    """Return writer options for the step partitions at `path`."""
    return {"maxRecordsPerFile": rows_per_file, **Folder(spark, path).parquet_options()}


def _read_step_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read `step=N` directories as partitions, so that filters on `step` benefit from partition pruning."""
    with using_settings(spark, listing_settings(spark)):
        return spark.read.schema(schema).parquet(path)


def _read_recursive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    with using_settings(spark, listing_settings(spark)):
        return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _step_from_path() -> Column:
    return regexp_extract("_metadata.file_path", r"/step=(-?\d+)/", 1).try_cast("int")
