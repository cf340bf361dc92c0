"""K-means clustering of zones by hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from cabstand.functions.times import calendar_part
from cabstand.storage.scratch import materialize

_HOURS_PER_DAY = 24
_SEEDS = range(20)
_CONVERGENCE_PARAMS = {"tol": 1e-12, "maxIter": 10_000}


def build_demand_profiles(
    facts: DataFrame, min_trips: int = _HOURS_PER_DAY
) -> DataFrame:
    """Return the trip count, peak hour and hourly pickup shares (``profile``) of zones with at least ``min_trips``."""
    hourly_counts_sql = ", ".join(
        f"coalesce(sum(count) FILTER (WHERE hour = {hour}), 0)"
        for hour in range(_HOURS_PER_DAY)
    )
    return (
        facts.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            col("pickup_locationid").alias("locationid"),
            calendar_part("pickup_datetime", "hour").alias("hour"),
        )
        .count()
        .groupBy("locationid")
        .agg(
            F.sum("count").alias("trips"), expr(f"array({hourly_counts_sql}) AS hourly")
        )
        .filter(col("trips") >= min_trips)
        .selectExpr(
            "locationid",
            "trips",
            "array_position(hourly, array_max(hourly)) - 1 AS peak_hour",
            "transform(hourly, pickups -> pickups / trips) AS profile",
        )
    )


def cluster_zones_by_demand(facts: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones by demand profile with k-means and compute each zone's ``distance`` to its centroid.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct profiles. Clusters are
    numbered from 1, ordered by their minimum location id.
    """
    profiles = materialize(
        build_demand_profiles(facts).sortWithinPartitions("locationid")
    )
    assignments, labels = _assign_clusters(
        profiles, min(num_clusters, profiles.select("profile").distinct().count())
    )
    hourly_means_sql = ", ".join(
        f"avg(profile[{hour}])" for hour in range(_HOURS_PER_DAY)
    )
    centroids = assignments.groupBy("label").agg(
        expr(f"array({hourly_means_sql}) AS centre")
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (share, mean) -> (share - mean) * (share - mean))"
    )
    return assignments.join(centroids, "label").select(
        "locationid",
        "trips",
        "peak_hour",
        array_position(lit(labels), col("label")).alias("cluster_no"),
        expr(
            f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance"
        ),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[int]]:
    """Return the profiles with a cluster ``label`` column, and the labels sorted by minimum location id."""
    if num_clusters < 2:
        return profiles.withColumn("label", lit(0)), [0]
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # A poor initialization can produce an empty cluster, so retry with different seeds.
    for seed in _SEEDS:
        kmeans = KMeans(
            predictionCol="label",
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            **_CONVERGENCE_PARAMS,
        )
        assignments = kmeans.fit(features_df).transform(features_df)
        min_id_rows = (
            assignments.groupBy("label")
            .agg(F.min("locationid").alias("first_id"))
            .collect()
        )
        if len(min_id_rows) == num_clusters:
            return assignments, [
                row.label for row in sorted(min_id_rows, key=lambda row: row.first_id)
            ]
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {len(_SEEDS)} attempts"
    )
