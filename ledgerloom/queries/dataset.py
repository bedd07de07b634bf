"""Readers and storage locations for a data directory that stores each of the bank's tables as `<name>.parquet`."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.locations import Locations
from ledgerloom.plans.scratch import scratch_path
from ledgerloom.sources.csv_exports import read_export_lines
from ledgerloom.sources.history import read_history
from ledgerloom.sources.profiles import read_profiles
from ledgerloom.sources.topics import read_captured_messages


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested transaction history."""
    return read_history(spark, f"{data_dir}/txn_history.parquet")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages captured from the raw topic."""
    return read_captured_messages(spark, f"{data_dir}/txn_messages.parquet")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source system's CSV exports, one row per line."""
    return read_export_lines(spark, f"{data_dir}/txn_csv_lines.parquet")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_profiles(spark, f"{data_dir}/customer_profiles.parquet")


def create_empty_locations(spark: SparkSession) -> Locations:
    """Return new, empty locations in shared storage with a unique catalog database name."""
    return Locations(
        scratch_path(spark, "run"), database=f"ledgerloom_{uuid.uuid4().hex}"
    )


def create_dataset_locations(spark: SparkSession, data_dir: str) -> Locations:
    """Return new locations whose history and profile paths point to the tables in `data_dir`."""
    input_paths = {
        "history": f"{data_dir}/txn_history.parquet",
        "profiles": f"{data_dir}/customer_profiles.parquet",
    }
    return replace(create_empty_locations(spark), overrides=input_paths)
