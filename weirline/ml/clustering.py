"""K-means on imputed and scaled features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    var_pop,
    when,
    zeroifnull,
)

from weirline.functions.numbers import finite
from weirline.ml.models import without_summary
from weirline.ml.scaling import fit_scalers
from weirline.session import cached, run_concurrently


def k_means(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    k: int,
    seed: int,
    n_init: int = 3
) -> DataFrame:
    """Return each row's ``cluster``, its ``squared_distance`` to the centroid, and the total ``inertia``.

    Missing values are imputed with the column mean, and each column is min-max scaled to [0, 1]. K-means
    converges to a local optimum, so the best of ``n_init`` runs is kept. If all rows are identical,
    they form a single cluster.
    """
    scalers = fit_scalers(df, columns)
    scaled_cols = {
        name: zeroifnull(scaler.to_unit(coalesce(finite(col(name)), lit(scaler.mean))))
        for name, scaler in scalers.items()
    }
    scaled_df = df.select(key, *columns).withColumns(scaled_cols)
    if all(scaler.minimum == scaler.maximum for scaler in scalers.values()):
        return scaled_df.selectExpr(
            key, "0 AS cluster", "0d AS squared_distance", "0d AS inertia"
        )
    assigned_df = _assign_clusters(scaled_df, columns, k, range(seed, seed + n_init))

    # Recompute the centroids, since the model's centres lag its final assignment by one iteration.
    means = array(*map(avg, columns)).alias("centre")
    cluster_inertia = (sum(map(var_pop, columns)) * count("*")).alias("inertia")
    cluster_stats = assigned_df.groupBy("cluster").agg(means, cluster_inertia).collect()
    centroid = coalesce(
        *[when(col("cluster") == row.cluster, lit(row.centre)) for row in cluster_stats]
    )
    return assigned_df.withColumn("centre", centroid).select(
        key,
        col("cluster").alias("cluster", metadata={}),
        sum(
            (col(name) - col("centre")[i]) ** 2 for i, name in enumerate(columns)
        ).alias("squared_distance"),
        lit(sum(row.inertia for row in cluster_stats)).alias("inertia"),
    )


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], k: int, seeds: Sequence[int]
) -> DataFrame:
    features_df = df.withColumn("features", array_to_vector(array(*columns)))
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster") for seed in seeds
    ]
    with cached(features_df.select("features")) as train_df:
        models = run_concurrently(
            df.sparkSession,
            [partial(estimator.fit, train_df) for estimator in estimators],
        )
    return without_summary(
        min(models, key=lambda model: model.summary.trainingCost)
    ).transform(features_df)
