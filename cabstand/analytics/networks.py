"""Graph analytics with zones as nodes. Trips are aggregated to one edge per route before any iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from cabstand.functions.times import seconds_between
from cabstand.models.zones import filter_known_zones
from cabstand.operators.graphs import compute_shortest_paths, compute_pagerank
from cabstand.operators.percentiles import compute_exact_percentiles
from cabstand.storage.scratch import materialize

_EDGE_COLUMN_MAPPING = {"pickup_locationid": "source", "dropoff_locationid": "target"}


def compute_zone_pagerank(
    facts: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank score of each known zone, with edges weighted by trip count."""
    trips_by_route = facts.withColumnsRenamed(_EDGE_COLUMN_MAPPING).groupBy(
        "source", "target"
    )
    edges = materialize(trips_by_route.agg(count("*").alias("weight")))
    nodes = filter_known_zones(zones).selectExpr("locationid AS id", "zone")
    trip_counts = (
        edges.unpivot("weight", ["source", "target"], "trip_end", "id")
        .groupBy("id")
        .agg(
            expr("sum(weight) FILTER (WHERE trip_end = 'source') AS trips_out"),
            expr("sum(weight) FILTER (WHERE trip_end = 'target') AS trips_in"),
        )
    )
    return (
        nodes.join(compute_pagerank(nodes, edges, damping), "id")
        .join(trip_counts, "id", "left")
        .fillna(0, ["trips_out", "trips_in"])
        .selectExpr(
            "id AS locationid", "zone", "trips_out", "trips_in", "share AS score"
        )
    )


def find_fastest_zone_paths(facts: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the shortest-path and direct-route travel times, in seconds, for each pair of connected zones.

    Each route with at least ``min_trips`` trips of positive duration is an edge, weighted by their median duration.
    """
    durations_df = (
        facts.withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .withColumn("seconds", seconds_between("pickup_datetime", "dropoff_datetime"))
        .filter("source <> target AND seconds > 0")
    )
    medians = compute_exact_percentiles(
        durations_df,
        ["source", "target"],
        "seconds",
        {"cost": 0.5},
        counts={"trips": lit(True)},
    )
    edges = materialize(medians.filter(col("trips") >= min_trips).drop("trips"))
    return (
        compute_shortest_paths(edges)
        .join(
            edges.withColumnRenamed("cost", "direct_seconds"),
            ["source", "target"],
            "left",
        )
        .toDF("from_locationid", "to_locationid", "fastest_seconds", "direct_seconds")
    )
