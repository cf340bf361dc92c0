"""Near-duplicate detection using an exact Jaccard self-join on word shingles and connected components.

1. A single pass fingerprints each document's shingle set, to deduplicate identical sets, and sketches shingle
   frequencies.
2. ``build_neighbourhoods`` uses prefix filtering to group the sets that must be compared.
3. ``tiles`` co-locates those candidates, and ``set_join`` joins them within a task, pruning by set relations.
4. Tasks emit only the links needed to connect their sets, and these are merged into connected components.

Shingles are compared by 56-bit hashes and whole sets by 128-bit hashes. Nothing else is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, struct

from cabstand.llm.batches import Batches, split_batches, map_batches
from cabstand.llm.components import connected_components
from cabstand.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key_to_doc_id,
    filter_kept_rows,
    select_keyed_texts,
)
from cabstand.llm.joins import lookup_join, broadcast_if_small, with_group_aggregates
from cabstand.llm.neighbourhoods import JaccardJoin, build_neighbourhoods
from cabstand.llm.shingles import (
    NUM_COUNTERS,
    ShingleOrder,
    get_counter_indices,
    fingerprint,
    compress_sketch,
    build_shingle_sets,
    tag_of,
    unpacked_sketch,
)
from cabstand.llm.steps import materialize, stored
from cabstand.llm.tiles import find_all_links, find_linked_components

_SKETCH_MERGE_FAN_IN = 16


def find_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin(), count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each input row.

    A component is a set of transitively linked rows. It is identified by its smallest id, and that row is kept.
    ``count_links`` adds an ``n_links`` column. This compares every pair of similar but distinct texts, block by
    block, so its runtime is quadratic in the cluster size; computing only the components is not.

    A null text or one without words has no shingles and forms a singleton component. Texts are never truncated,
    and the threshold is inclusive. Duplicate rows link to each other, and at most one of them is kept. Null ids
    sort last, other columns are ignored, and empty input gives an empty result.
    """
    marked_df = _mark_near_duplicates(docs, join, count_links)
    leading_cols = (
        key_to_doc_id().alias("doc_id"),
        "n_shingles",
        key_to_doc_id("leader").alias("component_id"),
    )
    return marked_df.select(
        *leading_cols, "component_size", "kept", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, one per component, with all columns unchanged."""
    return filter_kept_rows(
        docs, _mark_near_duplicates(docs, join, False).filter("component_size > 1")
    )


@stored
def _mark_near_duplicates(
    docs: DataFrame, join: JaccardJoin, count_links: bool
) -> DataFrame:
    texts = select_keyed_texts(docs)
    schema = f"{DOC_KEY_SCHEMA}, size bigint, node binary, tag bigint, sketch binary"
    stats_df = map_batches(
        texts, partial(_compute_shingle_stats, width=join.shingle_words), schema
    )
    stats_df = materialize(stats_df.withColumn("place", monotonically_increasing_id()))
    shingle_counts = merge_sketches(
        stats_df.filter("sketch IS NOT NULL").select("sketch")
    )
    shingle_order = docs.sparkSession.sparkContext.broadcast(
        ShingleOrder(shingle_counts, join.hot_list)
    )
    doc_stats_df = stats_df.filter("doc IS NOT NULL").drop("sketch")
    set_aggs = count("*").alias("copies"), F.min(struct(*DOC_KEY, "place")).alias(
        "first"
    )
    sets_df = materialize(
        doc_stats_df.filter("size > 0").groupBy("node", "tag", "size").agg(*set_aggs)
    )

    members_df = build_neighbourhoods(
        texts, join, shingle_order, int(shingle_counts.sum())
    ).join(sets_df, "tag")
    members_df = materialize(
        members_df.select(
            "home", "node", "first.doc", "first.version", "size", "copies"
        )
    )
    if count_links:
        links_df = find_all_links(members_df, texts, join, shingle_order)
        roots_df = connected_components(links_df)
        sets_df = sets_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
    else:
        roots_df = find_linked_components(members_df, texts, join, shingle_order)
        sets_df = sets_df.withColumn("links", lit(None).cast("bigint"))

    clustered_df = sets_df.join(broadcast_if_small(roots_df), "node", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    clustered_df = materialize(
        clustered_df.selectExpr(
            "node", "coalesce(root, node) AS root", "copies", "first", "links"
        )
    )
    clustered_df = materialize(
        with_group_aggregates(
            clustered_df,
            ["root"],
            F.min("first").alias("best"),
            F.sum("copies").alias("rows"),
        )
    )
    return lookup_join(
        doc_stats_df, clustered_df, ["node"], "left", size="copies"
    ).selectExpr(
        *DOC_KEY,
        "size AS n_shingles",
        "coalesce(best.doc, doc) AS leader",
        "coalesce(rows, 1L) AS component_size",
        "coalesce(best.place = place, true) AS kept",
        "coalesce(links, 0L) + coalesce(copies - 1, 0L) AS n_links",
    )


def _compute_shingle_stats(batches: Batches, width: int) -> Iterator[tuple]:
    """Yield one row per text, followed by a final row with the task's shingle frequency sketch."""
    counts = None
    for chunk in split_batches(batches):
        sets = build_shingle_sets(chunk["text"], width)
        counts = np.zeros(NUM_COUNTERS, np.int64) if counts is None else counts
        np.add.at(counts, get_counter_indices(np.concatenate(sets)), 1)
        # Empty sets never link. Give them per-document node ids so they do not skew joins on this column.
        nodes = [
            fingerprint(shingles) if len(shingles) else b"%d" % doc
            for shingles, doc in zip(sets, chunk["doc"].to_pylist())
        ]
        yield chunk["doc"], chunk["version"], list(map(len, sets)), nodes, list(
            map(tag_of, nodes)
        ), [None] * len(sets)
    if counts is not None:
        yield *[[None]] * 5, [compress_sketch(counts)]


def merge_sketches(
    sketches_df: DataFrame, fan_in: int = _SKETCH_MERGE_FAN_IN
) -> np.ndarray:
    """Sum a materialized ``sketch`` column by tree aggregation, collecting at most ``fan_in`` sketches to the driver."""

    def sum_sketches(blobs: Iterator[bytes]) -> np.ndarray:
        return sum(map(unpacked_sketch, blobs), np.zeros(NUM_COUNTERS, np.int64))

    def merge_partition(batches: Batches) -> Iterator[tuple]:
        yield (
            [
                compress_sketch(
                    sum_sketches(
                        blob.as_py() for batch in batches for blob in batch["sketch"]
                    )
                )
            ],
        )

    num_sketches = sketches_df.count()
    while num_sketches > fan_in:
        num_sketches = math.ceil(num_sketches / fan_in)
        sketches_df = materialize(
            map_batches(
                sketches_df.coalesce(num_sketches), merge_partition, "sketch binary"
            )
        )
    return sum_sketches(row.sketch for row in sketches_df.collect())
