"""K-means clustering of bins with similar behavior."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.defaults import RANDOM_STATE
from binwright.functions.numeric import comparable, finite_or_zero
from binwright.plans.staging import run_concurrently, stage

NUM_CLUSTERS = 5
NUM_RESTARTS = 3
ROWS_PER_PARTITION = 200_000
CLUSTER_FEATURES = ("avg_coverage_before", "avg_improvement", "avg_bin_weight")


def cluster_bins(
    bins: DataFrame, num_clusters: int = NUM_CLUSTERS, random_state: int = RANDOM_STATE
) -> DataFrame:
    """Run k-means on standardized coverage, improvement and weight, numbering clusters by ascending coverage.

    Points are partitioned and sorted by bin name and rounded to nine decimals for fitting, which makes
    centroid initialization deterministic. The restart with the lowest training cost is kept.
    """
    stat_exprs = (
        F.array(F.avg(name), F.stddev_pop(name)).alias(name)
        for name in CLUSTER_FEATURES
    )
    stats = bins.agg(F.count("*").alias("bins"), *stat_exprs).first()
    if not stats.bins:
        return bins.select(
            "bin_name",
            *CLUSTER_FEATURES,
            F.lit(0).alias("cluster_id"),
            F.lit(0.0).alias("distance"),
        )
    point = F.array(*(_z_score(name, *stats[name]) for name in CLUSTER_FEATURES)).alias(
        "point"
    )
    partitioned = bins.select("bin_name", *CLUSTER_FEATURES, point).repartition(
        math.ceil(stats.bins / ROWS_PER_PARTITION), "bin_name"
    )
    vector = array_to_vector(F.transform("point", comparable))
    points = stage(partitioned.sortWithinPartitions("bin_name")).withColumn(
        "features", vector
    )

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=random_state + restart, maxIter=30, tol=0.01
        ).fit(points)

    models = run_concurrently(
        bins.sparkSession,
        *(partial(fit_kmeans, restart) for restart in range(NUM_RESTARTS)),
    )
    assignments = min(
        models, key=lambda model: round(model.summary.trainingCost / stats.bins, 9)
    ).transform(points)
    return _with_distances(assignments).select(
        "bin_name", *CLUSTER_FEATURES, "cluster_id", "distance"
    )


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Assign cluster IDs in centroid order and add each point's Euclidean distance to its centroid."""
    dims = range(len(CLUSTER_FEATURES))
    point = F.col("point")
    centroids = (
        assignments.groupBy("prediction")
        .agg(F.array(*(F.avg(point[dim]) for dim in dims)).alias("centre"))
        .select(
            F.posexplode(F.sort_array(F.collect_list(F.struct("centre", "prediction"))))
        )
        .select(F.col("pos").alias("cluster_id"), "col.*")
    )
    distance = F.sqrt(sum((point[dim] - F.col("centre")[dim]) ** 2 for dim in dims))
    return assignments.join(F.broadcast(centroids), "prediction").withColumn(
        "distance", distance
    )


def _z_score(column_name: str, mean: float | None, stddev: float | None) -> Column:
    if stddev is None or stddev < 1e-12:
        return F.lit(0.0)
    return finite_or_zero((F.col(column_name) - mean) / stddev)
