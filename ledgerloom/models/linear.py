"""Training, scoring and evaluation helpers for linear and logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, exp, explode, lit

from ledgerloom.plans.scratch import save

# Each solver iteration scans all training data, and converging beyond this tolerance no longer changes the ranking.
TOLERANCE = 1e-4


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a vector, replacing nulls with 0."""
    return array_to_vector(_to_double_array(features))


def linear_score(
    model: LogisticRegressionModel | LinearRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the linear predictor as a column expression, which avoids vectors and stays in whole-stage codegen."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        _to_double_or_zero(feature) * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(model.intercept))


def fit_classifier(
    rows: DataFrame, features: Sequence[Column], label: Column, reg_param: float
) -> LogisticRegressionModel:
    """Fit an L2-regularised logistic regression, adding one all-zero example per class as a prior.

    The prior keeps the model well defined and avoids overconfidence with few examples or only one class. Duplicate
    examples are aggregated into one weighted row, so each solver iteration reads only distinct examples.
    """
    train_df = rows.select(
        _to_double_array(features).alias("inputs"), label.cast("double").alias("label")
    )
    prior_df = rows.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)), "id"
    )
    weighted_examples = save(
        train_df.union(prior_df).groupBy("inputs", "label").count()
    )
    estimator = LogisticRegression(
        regParam=reg_param, family="binomial", tol=TOLERANCE, weightCol="count"
    )
    model = estimator.fit(
        weighted_examples.rows.withColumn("features", array_to_vector(col("inputs")))
    )
    weighted_examples.discard()
    return model


def with_probability(
    rows: DataFrame,
    model: LogisticRegressionModel,
    features: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add the predicted probability. The `explode` stops predicate pushdown from duplicating the scoring expression."""
    return rows.withColumn(
        output_col, explode(array(1 / (1 + exp(-linear_score(model, features)))))
    )


def area_under_roc(rows: DataFrame, score: Column, label: Column) -> float:
    """Return the ROC AUC: the probability that a positive row outranks a negative one, with ties counting as half."""
    predictions = rows.select(
        score.cast("double").alias("score"), label.cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        predictions
    )


def _to_double_array(features: Sequence[Column]) -> Column:
    return array(*map(_to_double_or_zero, features))


def _to_double_or_zero(value: Column) -> Column:
    return coalesce(value.cast("double"), lit(0.0))
