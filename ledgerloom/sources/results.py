"""Read and write result tables that are overwritten on each job run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.session import listing_settings, using_settings
from ledgerloom.storage import Folder

# Maximum number of partitions to look up by path; above this, reading all partitions is faster.
MAX_PARTITION_PATHS = 10_000

# Standard CSV that preserves text as is: inner quotes are doubled and surrounding whitespace is not trimmed.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single-row DataFrame. Unlike one built from Python objects, writing it starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        *[value.alias(name) for name, value in values.items()]
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
    writer = df.hint("rebalance", *partition_columns).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_columns))


def overwrite_partitions_and_read(
    df: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Like `overwrite_partitions`, but also read back the full table."""
    overwrite_partitions(df, path, partition_column)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_partitions(path: str, schema: StructType, values_df: DataFrame) -> DataFrame:
    """List and read only the partitions in the single-column `values_df`, or all if it exceeds `MAX_PARTITION_PATHS`."""
    spark = values_df.sparkSession
    partition_column = values_df.columns[0]
    partition_values = [
        str(value)
        for (value,) in values_df.dropna().distinct().take(MAX_PARTITION_PATHS + 1)
    ]
    pattern = (
        "*"
        if len(partition_values) > MAX_PARTITION_PATHS
        else "{" + ",".join(partition_values) + "}"
    )
    partition_dirs = Folder(spark, path).glob(f"{partition_column}={pattern}")
    with using_settings(spark, listing_settings(spark)):
        return (
            spark.read.schema(schema)
            .options(**({"basePath": path} if partition_dirs else {}))
            .parquet(*partition_dirs)
        )


def export_csv(
    df: DataFrame, path: str, sort_columns: Sequence[Column], single_file: bool = True
) -> None:
    """Write `df` as sorted CSV, overwriting the directory at `path`.

    A single file is written by one task. For larger exports, `single_file=False` sorts and writes in parallel,
    producing part files that each have a header and whose names follow the sort order.
    """
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*sort_columns)
        if single_file
        else df.orderBy(*sort_columns)
    )
    sorted_df.write.csv(path, mode="overwrite", **CSV_OPTIONS)
