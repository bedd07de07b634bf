"""Transaction volume forecasts per type and hour, used as a baseline for monitoring the hourly summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from ledgerloom.functions.clock import step_to_day, step_to_hour, step_as_long
from ledgerloom.plans.scratch import save
from ledgerloom.rules import DAY_STEPS, WEEK_STEPS

# Half-life of the exponential decay applied to hourly observations.
HALF_LIFE_STEPS = 10 * DAY_STEPS


def forecast_volume(txn: DataFrame, cutoff: int, horizon: int = DAY_STEPS) -> DataFrame:
    """Return `predicted_volume` and `actual_volume` per known type for each of the `horizon` steps after `cutoff`.

    The forecast is the type's median volume for that hour of day, multiplied by a day-of-week factor: the median
    ratio of observed volume to that baseline. Both medians are recency-weighted and include zero-volume hours, so
    the forecast adapts to a new daily peak within days but is robust to a spike of replayed rows of any size. Only
    rows up to the cutoff are used for fitting. Hours of day that they do not cover fall back to the type's mean.
    """
    step, level = col("step"), col("level")
    hourly_counts = save(
        txn.filter(step <= cutoff + horizon).groupBy("type", "step").count(),
        first=F.min("step"),
    )
    first_step = (
        cutoff
        if hourly_counts.metrics["first"] is None
        else min(hourly_counts.metrics["first"], cutoff)
    )
    calendar_cols = {
        "hour": step_to_hour(step),
        "weekday": step_to_day(pmod(step, lit(WEEK_STEPS))),
    }
    history = hourly_counts.rows.filter(
        (step <= cutoff) & isnotnull("type")
    ).withColumns(calendar_cols)
    recency_weight = _decay_weight(cutoff - step_as_long())
    hour_weight = _total_weight(col("hour"), DAY_STEPS, first_step, cutoff)

    levels = _weighted_medians(
        history.withColumn("level", col("count")),
        ["type", "hour"],
        "level",
        recency_weight / hour_weight,
    )
    levels = save(levels).rows
    hour_of_week_weight = _total_weight(
        col("weekday") * DAY_STEPS + col("hour"), WEEK_STEPS, first_step, cutoff
    )
    weekday_weights = (
        levels.withColumn(
            "weekday", explode(sequence(lit(0), lit(WEEK_STEPS // DAY_STEPS - 1)))
        )
        .groupBy("weekday")
        .agg(F.sum(level * hour_of_week_weight).alias("weekday_weight"))
        .filter(col("weekday_weight") > 0)
    )
    ratios = (
        history.join(levels, ["type", "hour"])
        .groupBy("weekday", F.round(col("count") / level, 3).alias("factor"))
        .agg(F.sum(level * recency_weight).alias("weight"))
        .join(weekday_weights, "weekday")
    )
    weekday_factors = _weighted_medians(
        ratios, ["weekday"], "factor", col("weight") / col("weekday_weight")
    )

    seasonal_forecast = zeroifnull(level) * coalesce("factor", lit(1.0))
    return (
        history.groupBy("type")
        .agg((F.sum("count") / (cutoff - first_step + 1)).alias("mean"))
        .withColumn("step", explode(sequence(lit(cutoff + 1), lit(cutoff + horizon))))
        .withColumns(calendar_cols)
        .join(levels, ["type", "hour"], "left")
        .join(
            weekday_weights.join(weekday_factors, "weekday", "left").fillna(
                0.0, "factor"
            ),
            "weekday",
            "left",
        )
        .join(hourly_counts.rows.filter(step > cutoff), ["type", "step"], "left")
        .select(
            "type",
            "step",
            zeroifnull("count").alias("actual_volume"),
            when(hour_weight > 0, seasonal_forecast)
            .otherwise(col("mean"))
            .alias("predicted_volume"),
        )
    )


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / HALF_LIFE_STEPS)


def _total_weight(
    offset: Column, period: int, first_step: int, last_step: int
) -> Column:
    """Sum the decay weights at `offset` in each period from `first_step` to `last_step`, as a geometric series."""
    min_age = pmod(last_step - offset.cast("long"), lit(period))
    num_terms = floor((last_step - first_step - min_age) / period) + 1
    return (
        _decay_weight(min_age)
        * (1 - _decay_weight(num_terms * period))
        / (1 - _decay_weight(lit(period)))
    )


def _weighted_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Return each group's weighted median, if positive. When weights sum to less than 1, the rest goes to implicit zeros."""
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(*keys).orderBy(desc(value_col))
    )
    return (
        df.withColumn("reached", cumulative_weight)
        .filter("reached >= 0.5")
        .groupBy(*keys)
        .agg(F.max(value_col).alias(value_col))
    )
