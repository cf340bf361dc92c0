"""Candidate generation for a Jaccard join by prefix filtering, without materializing candidate pairs.

The prefixes of all sets are shuffled into posting lists. An entry is kept only if its list has another entry
whose size and position allow a link. Lists with the same smallest set tag, their *home*, are merged, and their
sets form a *neighbourhood*. Any two linked sets share a neighbourhood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from cabstand.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    map_groups,
    pack_by_bucket,
    concat_ranges,
    find_run_starts,
)
from cabstand.llm.joins import with_group_aggregates
from cabstand.llm.shingles import fingerprint, build_shingle_sets, tag_of
from cabstand.llm.steps import materialize

_INDEX_ENTRY_DTYPE = np.dtype(
    [("token", "<u8"), ("tag", "<i8"), ("size", "<i4"), ("position", "<i4")]
)
_ENTRIES_PER_BUCKET = 50_000
_INDEX_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings: documents link if their ``shingle_words``-word shingle sets have similarity >= ``threshold``.

    The other fields bound the work per task and never change the result: ``block_tokens`` is the size of a block
    of sets, and a posting list with more than about ``hot_list`` entries is spread across tasks.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    block_tokens: int = 250_000
    hot_list: int = 20_000

    def __post_init__(self):
        if not (isinstance(self.threshold, Fraction) and 0 < self.threshold <= 1):
            raise ValueError(
                "the threshold must be a Fraction above 0 and at most 1, so that ties are exact"
            )

    @property
    def slack(self) -> float:
        """The fraction of a set's tokens by which its prefix is extended, and which may later be pruned.

        Linked sets share more posting lists than the two can prune in total, while sets with only a few
        coincidental matches are pruned entirely.
        """
        return float(self.threshold) / 50

    @property
    def reach(self) -> float:
        """Positional filter bound: the minimum suffix length at a match, as a fraction of both sets' combined size."""
        return float(self.threshold / (1 + self.threshold)) - self.slack - 1e-9

    @property
    def prefix_share(self) -> float:
        """The fraction of a set that is indexed: enough to overlap with its smallest possible match."""
        return 1 - self.reach * (1 + self.threshold)


def build_neighbourhoods(
    texts: DataFrame, join: JaccardJoin, order: Broadcast, num_tokens: int
) -> DataFrame:
    """Return one row per neighbourhood member, with the neighbourhood's ``home`` and the set's ``tag``."""
    buckets = math.ceil(num_tokens * join.prefix_share / _ENTRIES_PER_BUCKET) + 1
    index_fn = partial(_index_prefixes, join=join, order=order, buckets=buckets)
    entries_df = map_batches(texts, index_fn, "bucket bigint, entries binary")
    schema = "home bigint, tag bigint, size bigint, hot_token bigint"
    candidates_df = map_groups(
        entries_df,
        ["bucket"],
        partial(_scan_posting_lists, join=join, order=order),
        schema,
    )
    if order.value.has_hot_tokens:
        candidates_df = materialize(candidates_df)
        hot_df = with_group_aggregates(
            candidates_df.filter("hot_token IS NOT NULL"),
            ["hot_token"],
            F.min("home").alias("common_home"),
        )
        candidates_df = candidates_df.filter("hot_token IS NULL").union(
            hot_df.select("common_home", "tag", "size", "hot_token")
        )
    match_counts_df = (
        candidates_df.repartition("tag").groupBy("tag", "size", "home").count()
    )
    count_window = Window.partitionBy("tag", "size").orderBy("count", desc("home"))
    is_within_slack = F.sum("count").over(count_window) <= floor(
        col("size") * join.slack
    )
    return (
        match_counts_df.withColumn("ignored", is_within_slack)
        .filter("NOT ignored")
        .select("home", "tag")
    )


def _index_prefixes(
    batches: Batches, join: JaccardJoin, order: Broadcast, buckets: int
) -> Iterator[tuple]:
    """Yield each set's prefix entries, bucketed by token. Hot tokens are salted by set tag to span buckets."""
    for batch in split_batches(batches, _INDEX_SLICE_BYTES):
        sets = (
            shingles
            for chunk in split_batches([batch])
            for shingles in build_shingle_sets(chunk["text"], join.shingle_words)
        )
        sets_by_tag = {tag_of(fingerprint(shingles)): shingles for shingles in sets}
        prefixes = [
            order.value.tokens(shingles)[: int(len(shingles) * join.prefix_share) + 1]
            for shingles in sets_by_tag.values()
        ]
        lengths = np.array(list(map(len, prefixes)))
        entries = np.empty(lengths.sum(), _INDEX_ENTRY_DTYPE)
        entries["token"], entries["position"] = np.concatenate(prefixes), concat_ranges(
            np.zeros_like(lengths), lengths
        )
        entries["tag"] = np.repeat(np.array(list(sets_by_tag), np.int64), lengths)
        entries["size"] = np.repeat(list(map(len, sets_by_tag.values())), lengths)
        salts = np.where(order.value.is_hot(entries["token"]), entries["tag"], 0).view(
            np.uint64
        )
        bucket_ids = ((entries["token"] + salts) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        sort_idx = np.argsort(bucket_ids, kind="stable")
        yield pack_by_bucket(entries.take(sort_idx), bucket_ids[sort_idx])


def _scan_posting_lists(
    rows: Iterator[dict], join: JaccardJoin, order: Broadcast
) -> Iterator[tuple]:
    """Yield a bucket's entries that may link with another entry in the same posting list.

    A bucket holds only part of a hot list, so hot entries are always kept.
    """
    entries = np.frombuffer(
        b"".join(row["entries"] for row in rows), _INDEX_ENTRY_DTYPE
    )
    sort_idx = np.argsort(entries["token"])
    tokens = entries["token"][sort_idx]
    lengths = np.diff(find_run_starts(tokens), append=len(tokens))
    entries = entries.take(
        sort_idx[np.repeat(lengths > 1, lengths) | order.value.is_hot(tokens)]
    )
    entries = entries.take(
        np.lexsort([entries["tag"], entries["size"], entries["token"]])
    )
    entries = entries.take(find_run_starts(entries))
    if not len(entries):
        return
    starts = find_run_starts(entries["token"])
    list_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(entries)))
    # Two entries are compatible if each set's size is within the other's ``size_limits`` value. Each list is offset
    # into a disjoint range, so a single running maximum and binary search cover all lists.
    size_limits = np.clip(
        (entries["size"] - entries["position"]) / join.reach - entries["size"], 0, 2**31
    )
    sizes = (list_ids << 32) + entries["size"]
    size_limits = (list_ids << 32) + size_limits.astype(np.int64)
    running_max = np.maximum.accumulate(size_limits)
    running_second_max = np.maximum.accumulate(
        np.minimum(size_limits, np.append(0, running_max[:-1]))
    )
    last_idx = np.searchsorted(sizes, size_limits, "right") - 1
    has_candidate = (last_idx >= 0) & (
        np.where(
            sizes <= size_limits, running_second_max[last_idx], running_max[last_idx]
        )
        >= sizes
    )
    is_hot = order.value.is_hot(entries["token"])
    keep_mask = has_candidate | is_hot
    homes = np.minimum.reduceat(entries["tag"], starts)[list_ids[keep_mask]]
    entries = entries[keep_mask]
    yield homes, entries["tag"], entries["size"], pa.array(
        entries["token"].astype(np.int64), mask=~is_hot[keep_mask]
    )
