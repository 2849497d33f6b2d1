"""Clustering of daily production profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_date
from gustline.functions.measures import constant_array
from gustline.learning import UNBOUNDED_MAX_ITER
from gustline.model import DAY_KEY, EPSILON, HOUR, POWER, RATED, TURBINE
from gustline.operators.register import turbines_with_rated_power
from gustline.operators.summaries import hourly_means
from gustline.series import Readings, aggregate_per_turbine
from gustline.sources.scratch import materialize_with_metrics

HOURS_PER_DAY = 24
# k-means has converged when no centroid moves by more than this fraction of the mean load.
RELATIVE_TOLERANCE = 1e-4


def cluster_daily_profiles(
    readings: Readings, register: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster turbine-days that have all 24 hourly loads by load profile, using k-means.

    Clusters are numbered in ascending order of load. ``centre_distance`` is the Euclidean
    distance to the centroid of the assigned cluster.
    """
    profile_hash = F.xxhash64(F.col("profile").cast("array<float>"))
    profiles, metrics = materialize_with_metrics(
        _build_daily_profiles(readings, register),
        differ=F.min(profile_hash) < F.max(profile_hash),
        load=F.avg("mean_load"),
    )
    centroids = [[0.0] * HOURS_PER_DAY]
    # MLlib's k-means fails with fewer than two distinct points.
    if metrics["differ"]:
        vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
        tolerance = RELATIVE_TOLERANCE * abs(metrics["load"])
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=UNBOUNDED_MAX_ITER, tol=tolerance
        )
        centroids = k_means.fit(vectors).clusterCenters()

    while True:
        assigned = _assign_clusters(profiles, sorted(centroids, key=sum))
        mean_profile = F.array(
            *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
        )
        cluster_means = dict(assigned.groupBy("cluster_no").agg(mean_profile).collect())
        ordered_means = (
            cluster_means.get(i, [0] * HOURS_PER_DAY) for i in range(num_clusters)
        )
        assigned_centroid = F.array(*map(constant_array, ordered_means))[
            F.col("cluster_no")
        ]
        distance = F.sqrt(_squared_distance(assigned_centroid))
        with_distance = assigned.withColumn("centre_distance", distance)
        if len(cluster_means) == num_clusters:
            break
        # k-means can leave a cluster empty; reseed it with the profile farthest from its centroid.
        farthest = with_distance.orderBy(F.desc("centre_distance"), *DAY_KEY).first()
        if farthest is None or farthest.centre_distance < EPSILON:
            break
        centroids = [*cluster_means.values(), farthest.profile]
    return with_distance.select(*DAY_KEY, "mean_load", "cluster_no", "centre_distance")


def _build_daily_profiles(readings: Readings, register: DataFrame) -> DataFrame:
    daily = aggregate_per_turbine(
        hourly_means(readings, POWER),
        [to_date(HOUR)],
        F.count(POWER).alias("hours"),
        F.avg(POWER).alias("mean_power"),
        F.sort_array(F.collect_list(F.struct(HOUR, POWER)))[POWER].alias("powers"),
    )
    complete_days = daily.where(F.col("hours") == HOURS_PER_DAY).join(
        turbines_with_rated_power(register), TURBINE
    )
    return complete_days.select(
        *DAY_KEY,
        (F.col("mean_power") / F.col(RATED)).alias("mean_load"),
        F.transform("powers", lambda power: power / F.col(RATED)).alias("profile"),
    )


def _assign_clusters(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    distances = F.array(
        *(_squared_distance(constant_array(centroid)) for centroid in centroids)
    )
    nearest_cluster = (
        F.array_position("distances", F.array_min("distances")).cast("int") - 1
    )
    return profiles.withColumn("distances", distances).withColumn(
        "cluster_no", nearest_cluster
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
