"""Registry of queries by name, used for listings and help text."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import (
    churn,
    customers,
    fraud,
    intake,
    marts,
    network,
    predictions,
    quality,
    reports,
    scores,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        intake,
        quality,
        fraud,
        churn,
        scores,
        reports,
        customers,
        network,
        predictions,
        marts,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
