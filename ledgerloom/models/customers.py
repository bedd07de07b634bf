"""Customer churn prediction and outgoing amount forecasting.

To avoid data leakage, both models train on earlier cutoffs whose outcomes were already known at the prediction
cutoff. No row after that cutoff can influence a prediction.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    count_if,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    trim,
    try_divide,
    when,
)

from ledgerloom.functions.measures import is_customer, is_type, safe_log1p
from ledgerloom.models.linear import (
    feature_vector,
    fit_classifier,
    linear_score,
    with_probability,
)
from ledgerloom.plans.scratch import save
from ledgerloom.rules import DAY_STEPS, WEEK_STEPS, ChurnRule
from ledgerloom.schema import CASH_OUT

EARLIER_CUTOFFS = 3
SEGMENTS = ("basic", "retail", "premium", "business")


def build_behaviour_features(
    txn: DataFrame, cutoff: int, horizon: int, earlier: int = EARLIER_CUTOFFS
) -> DataFrame:
    """Build per-customer features as of the `cutoff` step, with labels from the next `horizon` steps.

    Returns one row per customer and cutoff, covering `cutoff` and `earlier` historical cutoffs. These start one
    horizon back and are spaced half a horizon apart. All cutoffs share a single scan and shuffle.
    """
    cutoffs = [cutoff, *(cutoff - horizon - n * (horizon // 2) for n in range(earlier))]
    age = col("cutoff") - col("step")
    is_past, is_future = age >= 0, age < 0
    amount = col("amount")

    def in_lookback(steps: int) -> Column:
        return is_past & (age < steps)

    def sum_amount_if(condition: Column) -> Column:
        return greatest(F.sum(when(condition, amount)), lit(0.0))

    return (
        txn.filter(is_customer())
        .withColumn("cutoff", explode(lit(cutoffs).cast("array<long>")))
        .filter(age >= -horizon)
        .groupBy("cutoff", col("nameOrig").alias("customerId"))
        .agg(
            F.min(when(is_past, age)).alias("idle_steps"),
            F.max(age).alias("tenure_steps"),
            count_if(is_past).alias("sent"),
            count_if(in_lookback(WEEK_STEPS)).alias("sent_in_week"),
            count_if(in_lookback(3 * DAY_STEPS)).alias("sent_in_three_days"),
            count_if(in_lookback(WEEK_STEPS) & is_type(CASH_OUT)).alias(
                "cash_outs_in_week"
            ),
            count_if(
                in_lookback(WEEK_STEPS)
                & (col("newbalanceOrig") <= ChurnRule.low_balance_up_to)
            ).alias("low_balances_in_week"),
            avg(when(is_past, safe_log1p(amount))).alias("mean_log_amount"),
            sum_amount_if(is_past).alias("lifetime_amount"),
            sum_amount_if(in_lookback(horizon)).alias("previous_amount"),
            sum_amount_if(is_future).alias("actual_amount"),
            (count_if(is_future) == 0).alias("went_quiet"),
        )
        .filter(col("sent") > 0)
    )


def with_profile(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the profile attributes that the churn model uses; they are null without a profile."""
    product_count = array_size(array_distinct("products")).alias("product_count")
    return customers.join(
        profiles.select("customerId", "segment", product_count), "customerId", "left"
    )


def fit_churn_model(
    train_df: DataFrame, reg_param: float = 1e-3
) -> LogisticRegressionModel:
    """Fit a `went_quiet` classifier on the output of `build_behaviour_features` joined with profiles."""
    return fit_classifier(
        train_df, _churn_feature_columns(), col("went_quiet"), reg_param
    )


def with_churn_probability(
    customers: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    return with_probability(
        customers, model, _churn_feature_columns(), "churn_probability"
    )


def forecast_value(
    txn: DataFrame, cutoff: int, horizon: int = WEEK_STEPS, reg_param: float = 1e-2
) -> DataFrame:
    """Forecast each customer's `predicted_amount` for the `horizon` steps after `cutoff`.

    `actual_amount` is the amount observed in those steps, and `previous_amount` covers the preceding period.
    Amounts span many orders of magnitude, so the ridge regression is fitted on ln(1 + amount). Falls back to
    `previous_amount` when there is too little history to train on.
    """
    is_train = col("cutoff") < cutoff
    label = safe_log1p(col("actual_amount"))
    customers = save(
        build_behaviour_features(txn, cutoff, horizon),
        lowest=F.min(when(is_train, label)),
        highest=F.max(when(is_train, label)),
    )
    scoring_df = customers.rows.filter(~is_train)
    prediction = col("previous_amount")
    if customers.metrics["lowest"] != customers.metrics["highest"]:
        features = _value_feature_columns()
        train_df = (
            customers.rows.filter(is_train)
            .select(feature_vector(features), label)
            .toDF("features", "label")
        )
        log_prediction = linear_score(
            LinearRegression(regParam=reg_param, solver="normal").fit(train_df),
            features,
        )
        prediction = expm1(
            least(greatest(log_prediction, lit(0.0)), lit(customers.metrics["highest"]))
        )
    return scoring_df.select(
        "customerId",
        "previous_amount",
        "actual_amount",
        prediction.alias("predicted_amount"),
    )


def _activity_feature_columns() -> list[Column]:
    sent_count = col("sent")
    idle_steps = col("idle_steps")
    tenure_steps = col("tenure_steps")
    txn_rate = sent_count / (tenure_steps - idle_steps + DAY_STEPS)
    return [
        log1p(idle_steps),
        log1p(tenure_steps),
        log1p(sent_count),
        log1p("sent_in_week"),
        log1p("sent_in_three_days"),
        log(txn_rate),
        # Expected transaction count over the idle period at the customer's historical rate.
        log1p(idle_steps * txn_rate),
        idle_steps > 3 * DAY_STEPS,
        idle_steps > WEEK_STEPS,
        try_divide("cash_outs_in_week", "sent_in_week"),
        try_divide("low_balances_in_week", "sent_in_week"),
    ]


def _churn_feature_columns() -> list[Column]:
    segment = lower(trim("segment"))
    profile_features = [col("product_count"), *[segment == name for name in SEGMENTS]]
    return [*_activity_feature_columns(), col("mean_log_amount"), *profile_features]


def _value_feature_columns() -> list[Column]:
    mean_log_amount = col("mean_log_amount")
    activity_features = _activity_feature_columns()
    amount_features = [
        mean_log_amount,
        safe_log1p(col("previous_amount")),
        safe_log1p(col("lifetime_amount")),
    ]
    return [
        *activity_features,
        *amount_features,
        *[mean_log_amount * feature.cast("double") for feature in activity_features],
    ]
