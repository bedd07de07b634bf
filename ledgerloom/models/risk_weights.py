"""Weights for the four risk factors, learned from fraud labels."""

import math
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, lit, log1p

from ledgerloom.functions.scoring import weighted_sum
from ledgerloom.operators.periods import filter_trailing_window
from ledgerloom.operators.risk import (
    FACTOR_SCORES,
    account_factors,
    risk_activity,
    with_risk_scores,
)
from ledgerloom.plans.scratch import save
from ledgerloom.rules import RiskPolicy

TERMS = (*FACTOR_SCORES.values(), "intercept")
PENALTY_MASK = np.array([1.0, 1.0, 1.0, 1.0, 0.0])
HESSIAN_INDICES = tuple(combinations_with_replacement(range(len(TERMS)), 2))
TOLERANCE = 1e-4


def fit_risk_weights(txn: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Fit a logistic regression for fraud on scored accounts and return each `term`'s `weight` and `odds_ratio`.

    The objective is the summed log loss plus an L2 penalty of half the squared factor weights. The result is
    empty unless both fraud and non-fraud accounts are present.
    """
    factors = save(
        account_factors(risk_activity(filter_trailing_window(txn, policy.window_steps)))
    )
    label = (col("fraud_count") > 0).cast("double").alias("label")
    scored = with_risk_scores(factors.rows, policy).withColumn("intercept", lit(1.0))
    examples = save(scored.select(*TERMS, label), positive=avg("label"))
    fraud_rate = examples.metrics["positive"]
    weights = (
        _minimise_loss(examples.rows, math.log(fraud_rate / (1 - fraud_rate)))
        if fraud_rate and fraud_rate < 1
        else []
    )
    factors.discard()
    examples.discard()
    fitted_weight = lit([float(weight) for weight in weights]).cast("array<double>")[
        col("id")
    ]
    return txn.sparkSession.range(len(weights), numPartitions=1).select(
        lit(list(TERMS))[col("id")].alias("term"),
        fitted_weight.alias("weight"),
        exp(fitted_weight).alias("odds_ratio"),
    )


def _minimise_loss(examples: DataFrame, intercept: float) -> np.ndarray:
    """Minimise the loss using Newton's method with step halving, running one aggregation per iteration.

    A single outlier account scales all other accounts' factors towards 0. First-order methods then stop far from
    the minimum or need hundreds of passes, whereas the exact Hessian gives convergence in a few.
    """
    evaluate = partial(_loss_and_newton_step, examples, _derivative_aggregates())
    weights = (1 - PENALTY_MASK) * intercept
    loss, step = evaluate(weights)
    while np.abs(step).max() > TOLERANCE:
        new_loss, new_step = evaluate(weights + step)
        if new_loss <= loss * (1 + 1e-12):
            weights = weights + step
            loss = new_loss
            step = new_step
        else:
            step = step / 2
    return weights + step


def _derivative_aggregates() -> list[Column]:
    """Build aggregates for the log loss, gradient and Hessian entries at `HESSIAN_INDICES` from the `margin` column."""
    features = [col(term) for term in TERMS]
    margin, label = col("margin"), col("label")
    probability = 1 / (1 + exp(-margin))
    error = probability - label
    variance = probability * (1 - probability)
    return [
        F.sum(greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin),
        array(*[F.sum(error * feature) for feature in features]),
        array(
            *[F.sum(variance * features[i] * features[j]) for i, j in HESSIAN_INDICES]
        ),
    ]


def _loss_and_newton_step(
    examples: DataFrame, derivatives: list[Column], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    margin = weighted_sum(dict(zip(TERMS, weights.tolist())))
    loss, gradient, hessian_entries = (
        examples.withColumn("margin", margin).agg(*derivatives).first()
    )
    hessian = np.zeros((len(TERMS), len(TERMS)))
    for (i, j), value in zip(HESSIAN_INDICES, hessian_entries):
        hessian[i, j] = hessian[j, i] = value
    step = np.linalg.solve(
        hessian + np.diag(PENALTY_MASK), -(gradient + PENALTY_MASK * weights)
    )
    return loss + (PENALTY_MASK * weights**2).sum() / 2, step
