"""Predicates, ratios and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    try_divide,
)

from ledgerloom.schema import CUSTOMER_PREFIX


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def is_fraud() -> Column:
    """Check the fraud label assigned by investigators. Only the value 1 means fraud."""
    return col("isFraud").eqNullSafe(1)


def is_type(txn_type: str) -> Column:
    return col("type").eqNullSafe(txn_type)


def is_customer(account_col: str = "nameOrig") -> Column:
    return col(account_col).startswith(CUSTOMER_PREFIX)


def all_not_null(*col_names: str) -> Column:
    """Return true when none of the columns is null."""
    condition = lit(True)
    for col_name in col_names:
        condition &= col(col_name).isNotNull()
    return condition


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or 0 when `total` is 0."""
    return coalesce(try_divide(part, total) * 100, lit(0.0))


def fraud_aggregates(count_alias: str) -> list[Column]:
    """Return aggregate expressions for the transaction count, `total_amount` and labelled `fraud_count`."""
    return [
        count("*").alias(count_alias),
        F.sum("amount").alias("total_amount"),
        count_if(is_fraud()).alias("fraud_count"),
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Return expressions that sum partial aggregates, preserving the column names."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def safe_log1p(value: Column) -> Column:
    """Compute ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0.0)))
