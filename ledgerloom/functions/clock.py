"""Conversions between steps and timestamps. A step is one hour, counted from the Unix epoch."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from ledgerloom.rules import DAY_STEPS

STEP_SECONDS = 3600
NIGHT_HOURS = 6

# A stream's watermark starts at the epoch and would drop negative steps as late data, so event time is shifted
# forward by about this many steps.
STREAM_LEAD_STEPS = 24_000_000


def step_as_long(col_name: str = "step") -> Column:
    """Cast a step column to long so that arithmetic on extreme values cannot overflow."""
    return col(col_name).cast("long")


def step_to_time(step: Column) -> Column:
    """Return the start timestamp of a step, independent of the session time zone."""
    return timestamp_seconds(step.cast("long") * STEP_SECONDS)


def time_to_step(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / STEP_SECONDS)


def step_to_day(step: Column) -> Column:
    return floor(step / DAY_STEPS).cast("int")


def step_to_hour(step: Column) -> Column:
    return pmod(step, lit(DAY_STEPS))


def utc_day(timestamp: Column) -> Column:
    """Convert a timestamp to days since the epoch in UTC."""
    return step_to_day(time_to_step(timestamp))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(utc_day(timestamp))


def is_night(step: Column) -> Column:
    return step_to_hour(step) < NIGHT_HOURS
