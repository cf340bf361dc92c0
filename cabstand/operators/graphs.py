"""Iterative algorithms on weighted, directed graphs, implemented as joins between checkpointed DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cabstand.operators.frames import union_all
from cabstand.operators.lookups import broadcast_if_small, is_small
from cabstand.session import get_parallelism, create_isolated_session
from cabstand.storage.scratch import checkpoint, materialize

_CHECKPOINT_INTERVAL = 8
_SMALL_GRAPH_PARTITIONS = 8


def _prepare_edges_for_iteration(edges: DataFrame) -> DataFrame:
    """Materialize the edges in an isolated session, so that config changes do not affect other jobs.

    For a small graph, disable AQE and cap shuffle partitions: scheduling and re-planning the many stages
    would otherwise take longer than the computation itself.
    """
    spark = create_isolated_session(edges.sparkSession, {})
    edges = materialize(edges, spark)
    if is_small(edges):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            min(get_parallelism(spark), _SMALL_GRAPH_PARTITIONS),
        )
    return edges


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank, returning each node's ``id`` and its stationary probability as ``share``.

    ``nodes`` has a non-null ``id``; ``edges`` has ``source``, ``target`` and a positive ``weight``. With
    probability ``damping`` the random walk follows an edge in proportion to its weight. Otherwise, or from a
    dangling node, it teleports to a random node. Iteration stops once the L1 change per step is below ``tolerance``.
    """
    transitions = _prepare_edges_for_iteration(
        _build_transitions_with_hub(nodes, edges, damping)
    )
    lookup = broadcast_if_small(transitions)
    # Starting from the hub, advance two consecutive iterations together so they can be compared for convergence.
    ranks = transitions.filter("source IS NULL").selectExpr(
        "target AS id", "chance AS share", "if(target IS NULL, 1D, 0D) AS earlier_share"
    )
    join_condition = expr("id <=> source")
    target_id = expr("target AS id")
    rank_aggs = [
        expr(f"sum({name} * chance) AS {name}") for name in ("share", "earlier_share")
    ]
    delta = 1.0
    while delta >= tolerance:
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = (
                ranks.join(lookup, join_condition).groupBy(target_id).agg(*rank_aggs)
            )
        ranks = checkpoint(ranks)
        totals = ranks.selectExpr(
            "sum(abs(share - earlier_share))",
            "sum(share) FILTER (WHERE id IS NOT NULL)",
        )
        delta, non_hub_mass = totals.first()
    return ranks.filter("id IS NOT NULL").select(
        "id", (col("share") / non_hub_mass).alias("share")
    )


def _build_transitions_with_hub(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the transition probabilities, routing all teleports through a virtual hub node with a null ID.

    This needs two rows per node instead of one per node pair, and preserves the rank proportions among the
    real nodes. The hub has a self-loop with probability 0.5, which prevents the walk from oscillating.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    sources = nodes.selectExpr("id AS source").join(out_weights, "source", "left")
    return union_all(
        [
            edges.join(out_weights, "source").selectExpr(
                "source", "target", f"{damping}D * weight / outflow AS chance"
            ),
            sources.selectExpr(
                "source",
                "NULL AS target",
                f"if(outflow IS NULL, 1D, 1D - {damping}D) AS chance",
            ),
            nodes.selectExpr(
                "NULL AS source",
                "id AS target",
                f"0.5D / {max(nodes.count(), 1)} AS chance",
            ),
            nodes.sparkSession.sql(
                "SELECT NULL AS source, NULL AS target, 0.5D AS chance"
            ),
        ]
    )


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``cost``. Each iteration extends only the
    paths that improved in the previous one, and iteration stops when no path improves.
    """
    edges = _prepare_edges_for_iteration(edges)
    next_hops = broadcast_if_small(edges).selectExpr(
        "source AS target", "target AS next_target", "cost AS next_cost"
    )
    paths = edges.selectExpr("source", "target", "cost", "true AS improved")
    min_cost_aggs = [
        expr("min(cost) AS cost"),
        expr("coalesce(min(cost) < min(known_cost), true) AS improved"),
    ]
    while (frontier := paths.filter("improved")).count():
        extended = frontier.join(next_hops, "target").filter("source <> next_target")
        candidates = extended.selectExpr(
            "source", "next_target", "cost + next_cost", "NULL"
        )
        known_paths = paths.selectExpr("source", "target", "cost", "cost AS known_cost")
        paths = checkpoint(
            known_paths.union(candidates)
            .groupBy("source", "target")
            .agg(*min_cost_aggs)
        )
    return paths.drop("improved")
