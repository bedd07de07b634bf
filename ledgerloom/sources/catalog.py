"""External catalog tables over Parquet directories, so that analysts and reports can query them by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from ledgerloom.session import using_settings
from ledgerloom.storage import Folder

RECURSIVE_LOOKUP_OPTION = "OPTIONS (recursiveFileLookup 'true')"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_column: str | None = None,
    database_path: str | None = None,
) -> None:
    """Create the database and the external table `database.table` if they do not exist, then refresh the table.

    Without a `partition_column`, the table reads files recursively. Raises `ValueError` if the table already exists
    at another location, since readers would silently get the wrong data.
    """
    database = name.rpartition(".")[0]
    if database:
        location_clause = (
            f"LOCATION {_location_literal(spark, database_path)}"
            if database_path
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
        )
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    layout_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_column)})"
        if partition_column
        else RECURSIVE_LOOKUP_OPTION
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({columns_ddl}) USING parquet {layout_clause} "
        f"LOCATION {_location_literal(spark, path)}"
    )
    registered_path = _describe_table(spark, name)["Location"]
    if Folder(spark, registered_path).uri() != Folder(spark, path).uri():
        raise ValueError(
            f"Table {name} already exists over {registered_path}, not over {path}."
        )
    refresh_table(spark, name)


def refresh_table(spark: SparkSession, name: str) -> None:
    """Recover partitions and refresh cached metadata so that the table reflects the files in storage."""
    if _is_partitioned(spark, name):
        with using_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            spark.catalog.recoverPartitions(_quote_identifier(name))
    spark.catalog.refreshTable(_quote_identifier(name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by name, including data added after it was registered."""
    refresh_table(spark, name)
    return spark.table(_quote_identifier(name))


def max_partition_value(spark: SparkSession, name: str) -> int | None:
    """Return the maximum value of a table's integer partition column, using only catalog metadata."""
    if not _is_partitioned(spark, name):
        return None
    partition_value = substring_index("partition", "=", -1).try_cast("int")
    return (
        spark.sql(f"SHOW PARTITIONS {_quote_identifier(name)}")
        .agg(F.max(partition_value))
        .first()[0]
    )


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_quote_identifier(name))


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    if table_exists(spark, name):
        if spark.catalog.getTable(_quote_identifier(name)).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; dropping it could delete its data."
            )
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return "# Partition Information" in _describe_table(spark, name)


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row[0]: row[1]
        for row in spark.sql(
            f"DESCRIBE TABLE EXTENDED {_quote_identifier(name)}"
        ).collect()
    }


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _location_literal(spark: SparkSession, path: str) -> str:
    """Return the absolute URI as a SQL literal. The catalog would resolve a relative path against its warehouse."""
    return (
        "'" + Folder(spark, path).uri().replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
