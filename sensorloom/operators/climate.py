"""Cluster devices into climate zones with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, avg, col, count, hypot, lit, struct

from sensorloom.functions.means import mean
from sensorloom.operators.quality import is_in_range
from sensorloom.scratch import materialize

Centroid = tuple[float, float]

_FEATURE_COLUMNS = ("mean_temperature", "mean_humidity")
_CENTROID_COLUMNS = ("centre_temperature", "centre_humidity")
_POINTS_PER_TASK = 100_000
_CONVERGENCE_TOLERANCE = 0.005
_MAX_INITIALIZATIONS = 20


def compute_climate_features(logs: DataFrame) -> DataFrame:
    """Compute mean temperature and humidity per device, using only readings where both are in range."""
    valid_logs = logs.filter(is_in_range("temperature") & is_in_range("humidity"))
    return valid_logs.groupBy("device_id").agg(
        mean(col("temperature")).alias("mean_temperature"),
        mean(col("humidity")).alias("mean_humidity"),
    )


def cluster_climate_zones(
    points: DataFrame, num_zones: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each device to one of ``num_zones`` non-empty clusters, numbered by ascending centroid temperature.

    If there are at most ``num_zones`` distinct points, each one becomes its own cluster.
    """
    points = materialize(points)
    distinct_points = points.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("devices"))
    distinct_count = distinct_points.count()
    if distinct_count <= num_zones:
        return _assign_nearest_centroid(
            points,
            [
                tuple(row)
                for row in distinct_points.select(*_FEATURE_COLUMNS).take(num_zones)
            ]
            or [(0.0, 0.0)],
        )

    # Initial centroids are sampled by row position, so partitioning and sort order must depend only on the data.
    sorted_points = distinct_points.repartition(
        1 + distinct_count // _POINTS_PER_TASK, *_FEATURE_COLUMNS
    ).sortWithinPartitions(*_FEATURE_COLUMNS)
    training_data = materialize(sorted_points).select(
        array_to_vector(array(*_FEATURE_COLUMNS)).alias("features"), "devices"
    )
    for attempt in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=num_zones,
            seed=seed + attempt,
            weightCol="devices",
            maxIter=1000,
            tol=1e-4,
        ).fit(training_data)
        assignments = _assign_nearest_centroid(
            points,
            [tuple(centroid.round(6).tolist()) for centroid in model.clusterCenters()],
        )
        if _count_converged_clusters(assignments) == num_zones:
            return assignments
    raise RuntimeError(
        f"k-means found no {num_zones} settled, non-empty clusters in {_MAX_INITIALIZATIONS} starts."
    )


def _assign_nearest_centroid(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    candidates = (
        struct(
            hypot(
                col("mean_temperature") - temperature, col("mean_humidity") - humidity
            ).alias("distance"),
            lit(cluster_no).alias("cluster_no"),
            lit(temperature).alias("centre_temperature"),
            lit(humidity).alias("centre_humidity"),
        )
        for cluster_no, (temperature, humidity) in enumerate(sorted(centroids), start=1)
    )
    with_nearest = points.withColumn("nearest", array_min(array(*candidates)))
    return with_nearest.select(*points.columns, "nearest.*").drop("distance")


def _count_converged_clusters(assignments: DataFrame) -> int:
    """Count the non-empty clusters whose centroid is within tolerance of the mean of their points."""
    offsets = (
        avg(col(feature_col) - col(centroid_col))
        for feature_col, centroid_col in zip(_FEATURE_COLUMNS, _CENTROID_COLUMNS)
    )
    centroid_shifts = assignments.groupBy("cluster_no").agg(
        hypot(*offsets).alias("drift")
    )
    return centroid_shifts.filter(col("drift") <= _CONVERGENCE_TOLERANCE).count()
