"""Run a set similarity join within each neighbourhood, using tasks of bounded size.

Large neighbourhoods are split into blocks, and a *tile* is the one or two blocks compared in a task. ``members_df``
has one row per neighbourhood and set: the neighbourhood ID (``home``), the set's ``node``, ``size`` and number of
``copies``, and the key of a row in ``texts`` that has this set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    when,
)

from cabstand.llm.batches import map_groups
from cabstand.llm.components import connected_components
from cabstand.llm.documents import DOC_KEY
from cabstand.llm.joins import (
    lookup_join,
    hint_shuffle_hash,
    broadcast_if_small,
    with_group_aggregates,
)
from cabstand.llm.neighbourhoods import JaccardJoin
from cabstand.llm.set_join import find_similar_sets
from cabstand.llm.shingles import build_shingle_sets
from cabstand.llm.steps import materialize

_CHILD_BLOCKS = 8
# Fixed overhead added to each set's size, so that the number of sets per block is also bounded.
_SET_WEIGHT = 200


def find_linked_components(
    members_df: DataFrame, texts: DataFrame, join: JaccardJoin, order: Broadcast
) -> DataFrame:
    """Return each linked ``node`` with the ``root`` of its connected component.

    Blocks are first compared along a tree, which connects a cluster of near-duplicates in linear time. After that,
    only the sets outside a neighbourhood's largest component need to be compared with all others.
    """
    compare = partial(
        _compare_blocks,
        texts=_get_member_texts(members_df, texts),
        join=join,
        order=order,
        count_links=False,
    )
    members_df = materialize(_assign_blocks(members_df, join))
    # Each block's tile contains the block and its parent, so any two blocks are only a few tiles apart.
    children_expr = (
        f"sequence({_CHILD_BLOCKS} * block + 1, {_CHILD_BLOCKS} * (block + 1))"
    )
    tiles_expr = f"filter(array_append({children_expr}, block), tile -> tile < blocks AND (tile > 0 OR blocks = 1))"
    tree_tiles_df = members_df.selectExpr(
        "*", "0 AS left", f"explode({tiles_expr}) AS right", "0 AS side"
    )
    roots_df = connected_components(compare(tree_tiles_df))
    remaining_df = members_df.filter("blocks > 2").select(
        "home", "node", *DOC_KEY, "size", "copies"
    )
    if remaining_df.isEmpty():
        return roots_df
    remaining_df = materialize(
        remaining_df.join(broadcast_if_small(roots_df), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    component_sizes_df = remaining_df.groupBy("home", "root").count()
    largest_component_df = component_sizes_df.groupBy("home").agg(
        F.max(struct("count", "root")).alias("main"), F.sum("count").alias("sets")
    )
    flagged_df = lookup_join(
        remaining_df, materialize(largest_component_df), ["home"], size="sets"
    ).withColumn("settled", expr("root = main.root"))
    edges_df = compare(
        _replicate_to_all_tiles(_assign_blocks(flagged_df, join, col("settled")))
    )
    return connected_components(
        edges_df.select("node", "other").union(roots_df.select("node", "root"))
    )


def find_all_links(
    members_df: DataFrame, texts: DataFrame, join: JaccardJoin, order: Broadcast
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning the components. A node's ``links`` sum to its linked row count."""
    with_homes_df = members_df.withColumn(
        "homes", collect_list("home").over(Window.partitionBy("node"))
    )
    tiles = _replicate_to_all_tiles(_assign_blocks(with_homes_df, join))
    return materialize(
        _compare_blocks(
            tiles, _get_member_texts(members_df, texts), join, order, count_links=True
        )
    )


def _get_member_texts(members_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the deduplicated key and ``text`` of each member."""
    return materialize(
        texts.join(
            hint_shuffle_hash(members_df.select(*DOC_KEY)), DOC_KEY, "left_semi"
        ).distinct()
    )


def _assign_blocks(
    members_df: DataFrame, join: JaccardJoin, is_settled: Column | None = None
) -> DataFrame:
    """Add each member's ``block`` and the number of ``blocks`` in its neighbourhood.

    The first ``open_blocks`` blocks hold the members for which ``is_settled`` is false. Neighbourhoods with only
    one set are dropped.
    """
    is_settled = lit(False) if is_settled is None else is_settled

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("size") + _SET_WEIGHT).otherwise(0))
            / join.block_tokens
        )

    block_counts = count_blocks(~is_settled).alias("open_blocks"), (
        count_blocks(~is_settled) + count_blocks(is_settled)
    ).alias("blocks")
    settled_block = expr("open_blocks + pmod(xxhash64(node), blocks - open_blocks)")
    block = when(is_settled, settled_block).otherwise(
        expr("pmod(xxhash64(node), open_blocks)")
    )
    return (
        with_group_aggregates(members_df, ["home"], *block_counts)
        .filter("group_size > 1 AND open_blocks > 0")
        .withColumn("block", block)
    )


def _replicate_to_all_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each member to every block pair (``left``, ``right``) that includes its block and an open block."""
    partner = explode(
        expr("sequence(0L, if(block < open_blocks, blocks, open_blocks) - 1)")
    ).alias("partner")
    return members_df.select("*", partner).selectExpr(
        "*",
        "least(block, partner) AS left",
        "greatest(block, partner) AS right",
        "int(sign(block - partner)) AS side",
    )


def _compare_blocks(
    tiles: DataFrame,
    texts: DataFrame,
    join: JaccardJoin,
    order: Broadcast,
    count_links: bool,
) -> DataFrame:
    """Return each linked ``node``, its component's representative in the tile (``other``) and its ``links`` count."""
    tile_keys = ["home", "left", "right"]
    joined_df = texts.join(
        hint_shuffle_hash(
            tiles.select(
                *tile_keys, *DOC_KEY, "node", "side", "copies", *["homes"] * count_links
            )
        ),
        DOC_KEY,
    )
    compare = partial(
        _compare_block_sets, join=join, order=order, count_links=count_links
    )
    return map_groups(
        joined_df,
        tile_keys,
        compare,
        "node binary, other binary, links bigint",
        yields_rows=True,
    )


def _compare_block_sets(
    rows: Iterator[dict], join: JaccardJoin, order: Broadcast, count_links: bool
) -> Iterator[tuple]:
    """Compare the sets in one tile, skipping pairs on the same nonzero ``side``, which another tile covers."""
    rows = list(rows)
    sets = build_shingle_sets(
        pa.array([row["text"] for row in rows], pa.large_string()), join.shingle_words
    )
    size_order = sorted(range(len(rows)), key=lambda index: len(sets[index]))
    rows, sets = [rows[index] for index in size_order], [
        order.value.tokens(sets[index]) for index in size_order
    ]
    sides, copies = (
        np.array([row[name] for row in rows]) for name in ("side", "copies")
    )
    component_ids = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    # When two sets share several neighbourhoods, count their link only in the first.
    earlier_homes = [
        {home for home in row.get("homes", ()) if home < row["home"]} for row in rows
    ]

    def filter_candidates(index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[sides[candidates] == -sides[index]]
        return (
            candidates
            if count_links
            else candidates[component_ids[candidates] != component_ids[index]]
        )

    for index, matches in find_similar_sets(sets, join.threshold, filter_candidates):
        should_merge = np.zeros(len(rows), bool)
        should_merge[component_ids[matches]] = True
        component_ids[should_merge[component_ids]] = component_ids[index]
        if count_links:
            matches = [
                other
                for other in matches
                if earlier_homes[index].isdisjoint(earlier_homes[other])
            ]
            link_counts[index] += copies[matches].sum()
            link_counts[matches] += copies[index]
    min_node_by_component = {}
    for node, component_id, link_count in sorted(
        zip((row["node"] for row in rows), component_ids.tolist(), link_counts.tolist())
    ):
        if min_node_by_component.setdefault(component_id, node) != node or link_count:
            yield node, min_node_by_component[component_id], link_count
