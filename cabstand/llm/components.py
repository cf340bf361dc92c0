"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, xxhash64

from cabstand.llm.batches import Batches, rows_to_batches, map_batches
from cabstand.llm.joins import lookup_join
from cabstand.llm.steps import materialize, stored


@stored
def connected_components(edges: DataFrame, task_edges: int = 200_000) -> DataFrame:
    """Return each ``node`` in ``edges`` (``node``, ``other``) with the ``root`` that identifies its component.

    Each iteration maps a node to the highest-degree node among itself and its neighbours, so a star collapses in
    one iteration. Ties are broken by a per-iteration hash, which shrinks even a long chain by a constant factor
    each time. Once at most ``task_edges`` edges remain, a single task finishes with union-find. Nodes that have
    only self-loops are excluded.
    """
    edges = materialize(edges.filter("node != other").select("node", "other"))
    root_mappings = []
    while edges.count() > task_edges:
        symmetric_edges = edges.selectExpr(
            "inline(array((node, other), (other AS node, node AS other)))"
        )
        degrees = materialize(
            symmetric_edges.groupBy("other").agg(count("*").alias("degree"))
        )
        candidates = lookup_join(symmetric_edges, degrees, ["other"], size="degree")
        candidates = candidates.unionByName(degrees.selectExpr("other AS node", "*"))
        best_candidate = F.max(
            struct(
                "degree",
                xxhash64("other", lit(len(root_mappings))).alias("luck"),
                "other",
            )
        )
        root_mappings.append(
            materialize(
                candidates.groupBy("node").agg(best_candidate["other"].alias("root"))
            )
        )
        edges = _replace_with_roots(
            _replace_with_roots(edges, "node", root_mappings[-1]),
            "other",
            root_mappings[-1],
        ).filter("node != other")
        edges = materialize(
            edges.selectExpr(
                "least(node, other) AS node", "greatest(node, other) AS other"
            ).distinct()
        )
    node_type = dict(edges.dtypes)["node"]
    roots = map_batches(
        edges.coalesce(1), _union_find, f"node {node_type}, root {node_type}"
    )
    while root_mappings:
        roots = _replace_with_roots(root_mappings.pop(), "root", materialize(roots))
    return roots.select("node", "root")


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        roots.selectExpr(f"node AS {column}", "root AS replacement"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("replacement", column)).drop(
        "replacement"
    )


def _union_find(batches: Batches) -> Iterator[list]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    return rows_to_batches((node, find_root(node)) for node in parents)
