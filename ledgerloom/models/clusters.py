"""Customer segmentation by clustering on the lifetime value components."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from ledgerloom.models.linear import feature_vector
from ledgerloom.operators.lifetime_value import COMPONENTS
from ledgerloom.plans.scratch import save
from ledgerloom.session import run_concurrently


def customer_clusters(scores: DataFrame, k: int = 5, num_runs: int = 2) -> DataFrame:
    """Return each scored account's four components and its k-means `cluster_id`.

    k-means can converge to a poor local optimum, so it is run with `num_runs` seeds and the lowest-cost model is used.
    """
    accounts = save(
        scores.filter(col("clv_score").isNotNull()).select("customerId", *COMPONENTS)
    )
    if not accounts.count:
        return accounts.rows.withColumn("cluster_id", lit(0))
    features_df = accounts.rows.withColumn(
        "features", feature_vector([col(name) for name in COMPONENTS])
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = partial(
        KMeans, k=k, maxIter=200, tol=1e-6, solver="row", predictionCol="cluster_id"
    )
    models = run_concurrently(
        features_df.sparkSession,
        *[partial(k_means(seed=seed).fit, features_df) for seed in range(num_runs)]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def cluster_profiles(clusters: DataFrame) -> DataFrame:
    """Return the account count and component means for each cluster."""
    means = [avg(name).alias(name) for name in COMPONENTS]
    return clusters.groupBy("cluster_id").agg(count("*").alias("account_count"), *means)
