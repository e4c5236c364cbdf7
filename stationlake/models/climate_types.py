"""Climate types: stations clustered by their warmest and coldest month."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    count_distinct,
    lit,
    var_pop,
)

from stationlake.sources.workspace import materialize

_FEATURE_COLUMNS = ("warmest", "coldest")


def cluster_stations(
    monthly_baselines: DataFrame, max_clusters: int = 4, max_attempts: int = 10
) -> DataFrame:
    """Return each station's k-means ``cluster`` and the centroid of that cluster.

    There are fewer than ``max_clusters`` clusters only if there are fewer distinct feature vectors.
    A poor fit is retried with different seeds, up to ``max_attempts`` fits in total.
    """
    extremes = monthly_baselines.groupBy("station").agg(
        F.max("monthly_mean").alias("warmest"), F.min("monthly_mean").alias("coldest")
    )
    points = materialize(extremes, "climate-points")
    num_distinct, total_sum_squares = points.agg(
        count_distinct(*_FEATURE_COLUMNS),
        count("*") * sum(var_pop(feature) for feature in _FEATURE_COLUMNS),
    ).first()
    num_clusters = min(max_clusters, num_distinct)
    if num_clusters < 2:
        assignments = points.withColumn("cluster", lit(0))
    else:
        vectors = points.withColumn(
            "features", array_to_vector(array(*_FEATURE_COLUMNS))
        )
        assignments = _fit_kmeans(
            vectors, num_clusters, total_sum_squares, max_attempts
        ).transform(vectors)
    # Safe to broadcast: at most ``max_clusters`` rows, regardless of the number of stations.
    centroids = assignments.groupBy("cluster").agg(
        *(avg(feature).alias(f"centre_{feature}") for feature in _FEATURE_COLUMNS)
    )
    return assignments.join(broadcast(centroids), "cluster").select(
        "station", *_FEATURE_COLUMNS, *centroids.columns
    )


def _fit_kmeans(
    vectors: DataFrame, num_clusters: int, total_sum_squares: float, max_attempts: int
) -> KMeansModel:
    """Return the first fit that has no empty clusters and explains at least half the variance.

    If none qualifies, return the fit with the fewest empty clusters, then the lowest training cost.
    """
    attempts = []
    for seed in range(max_attempts):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=500, tol=1e-4, predictionCol="cluster"
        )
        model = kmeans.setInitSteps(2 + seed).fit(vectors)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        if not num_empty and model.summary.trainingCost <= total_sum_squares / 2:
            return model
        attempts.append((num_empty, model.summary.trainingCost, seed, model))
    return min(attempts)[-1]
