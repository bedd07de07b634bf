"""Helpers for finding the latest step in a history and filtering transactions by step."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from ledgerloom.functions.clock import step_as_long

SMALLEST_STEP = -(2**31)

# Maximum number of steps in an IN-list scan filter; larger sets fall back to a range filter.
MAX_LISTED_STEPS = 10_000


class EmptyHistoryError(RuntimeError):
    """Raised when no transaction has a step, so the as-of step cannot be determined."""


def require_steps(txn: DataFrame) -> None:
    """Raise if no transaction has a step. Jobs call this first so a missing load cannot overwrite prior results."""
    if txn.filter(col("step").isNotNull()).isEmpty():
        raise EmptyHistoryError(
            "The history has no transaction with a step; no output was replaced."
        )


def latest_step(txn: DataFrame, step_hint: int | None = None) -> int | None:
    """Return the maximum step. Earlier partitions are pruned if there are rows at or after `step_hint`.

    The hint defaults to the latest step partition among the input files of `txn`.
    """
    step_hint = _latest_partition_step(txn) if step_hint is None else step_hint
    max_step = (
        None
        if step_hint is None
        else txn.filter(col("step") >= step_hint).agg(F.max("step")).first()[0]
    )
    return txn.agg(F.max("step")).first()[0] if max_step is None else max_step


def require_latest_step(txn: DataFrame, step_hint: int | None = None) -> int:
    max_step = latest_step(txn, step_hint)
    if max_step is None:
        require_steps(txn)
    return max_step


def filter_trailing_window(
    txn: DataFrame, steps: int, as_of: int | None = None
) -> DataFrame:
    """Filter to the window of `steps` steps ending at `as_of` (default: the maximum step), with inclusive bounds.

    Either bound is pushed down to the scan, where it prunes step partitions and row groups.
    """
    if as_of is None and (step_hint := _latest_partition_step(txn)) is not None:
        as_of = latest_step(txn, step_hint)
    if as_of is not None:
        return txn.filter(
            col("step").between(max(as_of - steps + 1, SMALLEST_STEP), as_of)
        )
    window_start = greatest(
        F.max(step_as_long()) - (steps - 1), lit(SMALLEST_STEP)
    ).cast("int")
    return txn.filter(col("step") >= txn.agg(window_start).scalar())


def build_step_filter(txn: DataFrame) -> Column:
    """Build a literal predicate for scan pruning that matches every step in `txn`, and possibly others."""
    steps = [
        str(step)
        for (step,) in txn.select("step").dropna().distinct().take(MAX_LISTED_STEPS + 1)
    ]
    if len(steps) > MAX_LISTED_STEPS:
        return col("step").between(*txn.agg(F.min("step"), F.max("step")).first())
    return expr(f"step IN ({', '.join(steps)})") if steps else lit(False)


def _latest_partition_step(txn: DataFrame) -> int | None:
    """Return the latest step partition in Spark's existing file listing.

    The paths are fetched as a single string because `inputFiles` makes one Py4J call per file.
    """
    file_listing = txn.sparkSession._jvm.scala.runtime.ScalaRunTime.stringOf(
        txn._jdf.inputFiles()
    )
    return max(map(int, re.findall(r"/step=(-?[0-9]+)/", file_listing)), default=None)
