"""Column expressions for risk, lifetime value and dormancy classification."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from ledgerloom.rules import DormancyRule, RiskPolicy, ValuePolicy


def relative_to(value: Column, max_value: Column) -> Column:
    """Return `value / max_value`, or 0 when `max_value` is null or not positive. No minimum is subtracted."""
    return when(max_value > 0, value / max_value).otherwise(0.0)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum the weighted columns left to right. Order affects floating-point rounding, which can change a tier."""
    return reduce(
        operator.add, (col(col_name) * weight for col_name, weight in weights.items())
    )


def recency_score(idle_steps: Column, cutoff: int) -> Column:
    """Score recency as `1 / (idle_steps + 1)`, so a currently active account scores 1. Return 0 beyond the cutoff."""
    return when(idle_steps > cutoff, 0.0).otherwise(1.0 / (idle_steps + 1))


def risk_tier(score: Column, policy: RiskPolicy) -> Column:
    return (
        when(score > policy.high_above, "High")
        .when(score >= policy.medium_from, "Medium")
        .otherwise("Low")
    )


def value_tier(score: Column, policy: ValuePolicy) -> Column:
    """Map a lifetime value score to its tier. A null score maps to "At Risk"."""
    return (
        when(score > policy.high_above, "High Value")
        .when(score >= policy.growth_from, "Growth Potential")
        .otherwise("At Risk")
    )


def dormancy_severity(
    transaction_count: Column, idle_steps: Column, rule: DormancyRule
) -> Column:
    """Classify an account's dormancy, or return null if it is still active or has too few transactions."""
    is_dormant = (transaction_count >= rule.min_transactions) & (
        idle_steps > rule.dormant_after
    )
    return when(
        is_dormant,
        when(idle_steps > rule.severe_after, "Severely Dormant").otherwise("Dormant"),
    )
