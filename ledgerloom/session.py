"""Spark session creation, scoped configuration overrides and concurrent job execution."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs reuse more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps (session, setting) to the original value, followed by each active override in the order it was applied.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, object]] = {}
_settings_lock = threading.Lock()


def build_session(
    name: str = "ledgerloom",
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count are left to the deployment."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if dynamic allocation has not scaled up yet."""
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that limit file listing to one task per core instead of Spark's default of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings for the duration of a `with` block, then restore the previous values.

    Blocks in different threads may exit in any order; the last one to exit restores the original value.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_using_setting(spark, name, value))
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to use cores that would otherwise be idle.

    Returns their results in order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def _using_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    token = object()
    with _settings_lock:
        original_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        overrides = _setting_overrides.setdefault((spark, name), {None: original_value})
        overrides[token] = value
    try:
        yield
    finally:
        with _settings_lock:
            del overrides[token]
            value_to_restore = next(reversed(overrides.values()))
            if len(overrides) == 1:
                del _setting_overrides[spark, name]
            if value_to_restore is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_to_restore)
