"""Read customer profiles exported to Parquet from the profile store."""

from pyspark.sql import DataFrame, SparkSession

# `customerId` is the primary key (unique and non-null). All other fields are nullable.
PROFILE_SCHEMA = (
    "customerId string, name string, segment string, balance double, opened_on date, "
    "address struct<city: string, region: string>, products array<string>, notes string"
)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)
