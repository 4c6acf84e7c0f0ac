"""Principal component analysis and daily profile clustering across homes."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import is_finite
from gaugeworks.plans.sensors.readings import (
    compute_hourly_means,
    valid_temperature_sql,
    read_readings,
)
from gaugeworks.registry import job
from gaugeworks.schemas import MEASURES
from gaugeworks.sources.versioned import store_table
from gaugeworks.workspace import Workspace, materialize

_LOADINGS_SCHEMA = pa.schema(
    {
        "component_no": pa.int32(),
        "measure_name": pa.string(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
        "readings": pa.int64(),
    }
)


def compute_principal_components(
    readings: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the leading eigenvectors of the correlation matrix, using readings with all twelve measures finite.

    Each is signed so that its largest-magnitude loading is positive. The result is empty if any measure is constant.
    """
    complete_readings = readings.filter(" AND ".join(map(is_finite, MEASURES)))
    count, covariance = _compute_covariance(complete_readings)
    stddevs = np.sqrt(np.diag(covariance))
    loadings = []
    if stddevs.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        for rank in range(1, num_components + 1):
            vector, variance_ratio = eigenvectors[:, -rank], float(
                eigenvalues[-rank]
            ) / len(MEASURES)
            component = vector * np.sign(vector[np.abs(vector).argmax()])
            loadings += [
                (rank, name, loading, variance_ratio, count)
                for name, loading in zip(MEASURES, component.tolist())
            ]
    rows = [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in loadings]
    return readings.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _LOADINGS_SCHEMA)
    )


def _compute_covariance(readings: DataFrame) -> tuple[int, np.ndarray]:
    """Compute the row count and covariance matrix in one aggregation. Shifting by the first row keeps sums small."""
    covariance = np.zeros((len(MEASURES), len(MEASURES)))
    offsets = readings.select(*MEASURES).first()
    if offsets is None:
        return 0, covariance
    upper_indices = np.triu_indices(len(MEASURES))
    shifted = readings.selectExpr(
        *(f"double({name}) - ({offsets[name]}D) AS {name}" for name in MEASURES)
    )
    count, sums, cross_products = shifted.selectExpr(
        "count(*)",
        f"array({', '.join(f'sum({name})' for name in MEASURES)})",
        f"array({', '.join(f'sum({MEASURES[i]} * {MEASURES[j]})' for i, j in zip(*upper_indices))})",
    ).first()
    covariance[upper_indices] = covariance.T[upper_indices] = cross_products
    return count, covariance / count - np.outer(sums, sums) / count**2


@job
def sensor_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the twelve measures."""
    return compute_principal_components(read_readings(spark, data_dir))


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return `day_mean` and the mean-centred `profile` for each home and day with all 24 hourly living-room means."""
    hourly_means = compute_hourly_means(
        readings, {"temperature": valid_temperature_sql("temperature_salon")}
    ).dropna()
    return (
        hourly_means.groupBy(*exprs("home_id", "date(hour_start) AS record_date"))
        .agg(
            *exprs(
                "avg(temperature) AS day_mean",
                "sort_array(collect_list(struct(hour_no, temperature))) AS hours",
            )
        )
        .filter("size(hours) = 24")
        .selectExpr(
            "home_id",
            "record_date",
            "day_mean",
            "transform(hours, h -> h.temperature - day_mean) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return the profiles with their `cluster_no`, plus `days` and `mean_profile` per cluster."""
    profiles = materialize(profiles)
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered = with_columns(profiles, cluster_no="0")
    else:
        kmeans = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_no")
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        clustered = kmeans.fit(features_df).transform(features_df).drop("features")
    mean_profile = f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))}) AS mean_profile"
    return clustered, clustered.groupBy("cluster_no").agg(
        *exprs("count(*) AS days", mean_profile)
    )


@job
def day_profile_clusters(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Cluster daily living-room temperature profiles to find typical heating patterns.

    The four clusters' mean profiles are stored as `mean_day_profiles`.
    """
    clustered, centroids = cluster_profiles(
        build_daily_profiles(read_readings(spark, data_dir))
    )
    centroids = store_table(
        centroids, workspace or Workspace.scratch(spark), "mean_day_profiles"
    )
    distance = "aggregate(zip_with(profile, mean_profile, (a, b) -> (a - b) * (a - b)), 0D, (sum, part) -> sum + part)"
    return clustered.join(broadcast(centroids), "cluster_no").selectExpr(
        "home_id",
        "record_date",
        "day_mean",
        "cluster_no",
        f"{distance} AS squared_distance",
    )
