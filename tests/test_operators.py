from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from cabstand.feeds import TIMESTAMP_TYPE
from cabstand.operators.graphs import compute_shortest_paths, compute_pagerank
from cabstand.operators.lookups import broadcast_if_small, join_null_safe
from cabstand.operators.merge import filter_new_rows, ensure_deterministic
from cabstand.operators.percentiles import compute_exact_percentiles
from cabstand.operators.periods import filter_date_range, filter_time_range
from cabstand.operators.ranking import nth_per_group
from cabstand.operators.sessions import sessionize
from cabstand.operators.spread import rebalance_for_write
from cabstand.session import get_parallelism, tuned
from cabstand.storage.scratch import materialize
from tests.brute_force import all_pairs_shortest_paths, page_rank
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

KEY_VALUE_COLUMNS = {"k": "bigint", "v": "bigint"}


@pytest.mark.parametrize("range_width", [None, 7])
@pytest.mark.parametrize("interpolate", [True, False])
def test_exact_percentiles_match_reference(spark, range_width, interpolate):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(-40, 40) for _ in range(key or 300)]
        for key in (None, 1, 2, 10, 11, 20, 21)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(99, None)]
    percents = (1, 50, 90, 95, 100)

    def reference_percentile(values: list[int], percent: int):
        if interpolate:
            return float(np.percentile(values, percent))
        return sorted(values)[math.ceil(len(values) * percent / 100) - 1]

    result_df = compute_exact_percentiles(
        create_df(spark, KEY_VALUE_COLUMNS, rows),
        ["k"],
        "v",
        {f"p{percent}": percent / 100 for percent in percents},
        interpolate=interpolate,
        counts={"rows": lit(True)},
        range_width=range_width,
    )
    expected = [
        (key, len(values) + 1, *(reference_percentile(values, p) for p in percents))
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(result_df), [*expected, (99, 1, *[None] * len(percents))]
    )


def test_percentiles_treat_weights_as_frequencies(spark):
    df = create_df(
        spark,
        KEY_VALUE_COLUMNS | {"n": "bigint"},
        [(1, 10, 1), (1, 10, 2), (1, 20, 3), (1, None, 5), (None, None, 2)],
    )
    assert collect_sorted_rows(
        compute_exact_percentiles(df, ["k"], "v", {"median": 0.5}, weight="n")
    ) == [(None, None), (1, 15.0)]


def test_nth_per_group_skips_smaller_groups_and_limits_before_shuffle(spark):
    df = create_df(
        spark,
        KEY_VALUE_COLUMNS,
        [(1, 5), (1, 9), (1, None), (2, 4), (None, 1), (None, 1)],
    )
    result_df = nth_per_group(df, ["k"], ["v DESC NULLS LAST"], 2)
    assert "Partial" in get_physical_plan(result_df).partition("Exchange")[2]
    assert collect_sorted_rows(result_df) == [(None, 1), (1, 5)]


def test_sessionize_matches_sequential_scan(spark):
    rng = random.Random(2)
    start = datetime(1969, 12, 31, 22)
    timestamps = sorted(
        start + timedelta(seconds=150 * rng.randrange(300) + rng.choice([0, 0, 1e-6]))
        for _ in range(200)
    )
    sessions = [[timestamps[0]]]
    for ts in timestamps[1:]:
        if ts - sessions[-1][-1] > timedelta(minutes=5):
            sessions.append([])
        sessions[-1].append(ts)
    events_df = create_df(
        spark,
        {"k": "bigint", "at": TIMESTAMP_TYPE},
        [(key, ts) for key in (1, None) for ts in [*timestamps, None]],
    )
    expected = [
        (key, session[0], session[-1], len(session))
        for key in (1, None)
        for session in sessions
    ]
    assert_same_rows(
        collect_sorted_rows(sessionize(events_df, ["k"], "at", 300)), expected
    )


def test_date_range_includes_full_end_day_but_time_range_stops_at_end_timestamp(spark):
    df = create_df(
        spark,
        {"at": TIMESTAMP_TYPE},
        [("2024-03-15 00:00:00",), ("2024-03-15 23:59:59.999999",), (None,)],
    )
    assert filter_date_range(df, "at", date(2024, 3, 1), date(2024, 3, 15)).count() == 2
    assert (
        filter_time_range(df, "at", datetime(2024, 3, 1), datetime(2024, 3, 15)).count()
        == 1
    )


def test_lookup_is_broadcast_only_below_threshold(spark):
    df = create_df(spark, KEY_VALUE_COLUMNS, [(1, 1), (None, 2), (3, 3)])
    lookup_df = materialize(
        create_df(
            spark, {"k": "bigint", "name": "string"}, [(1, "one"), (None, "none")]
        )
    )
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for threshold, is_broadcast in ((10**6, True), (10, False)):
            joined_df = join_null_safe(
                df, broadcast_if_small(lookup_df, threshold), ["k"]
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) is is_broadcast
            assert collect_sorted_rows(joined_df) == [(None, 2, "none"), (1, 1, "one")]


def test_filter_new_rows_keeps_duplicates_and_matches_null_keys(spark):
    existing_df = create_df(spark, KEY_VALUE_COLUMNS, [(2, 0), (2, 0), (None, 0)])
    batch_df = ensure_deterministic(
        create_df(
            spark,
            KEY_VALUE_COLUMNS,
            [(2, 1), (None, 1), (7, 1), (7, 1), (7, 2), (8, 2)],
        )
    )
    assert collect_sorted_rows(
        filter_new_rows(batch_df, existing_df, ["k"]), *KEY_VALUE_COLUMNS
    ) == [(7, 1), (7, 1), (7, 2), (8, 2)]
    assert collect_sorted_rows(
        filter_new_rows(batch_df, existing_df, ["k"], in_order_of="v"),
        *KEY_VALUE_COLUMNS,
    ) == [(7, 1), (7, 1), (8, 2)]


def test_duplicates_spanning_chunks_are_all_kept_or_all_dropped(spark):
    duplicates_df = ensure_deterministic(
        spark.range(250_000, numPartitions=1).selectExpr("1L AS k", "0L AS v")
    )
    assert (
        filter_new_rows(
            duplicates_df, create_df(spark, KEY_VALUE_COLUMNS, [(2, 0)]), ["k"]
        ).count()
        == 250_000
    )
    assert (
        filter_new_rows(
            duplicates_df, create_df(spark, KEY_VALUE_COLUMNS, [(1, 0)]), ["k"]
        ).count()
        == 0
    )


def test_rebalance_splits_skewed_partition_but_not_small_partitions(spark):
    total_rows = 200_000 * get_parallelism(spark)
    skewed_df = ensure_deterministic(
        spark.range(total_rows).selectExpr("if(id < 40, id % 4, NULL) AS k")
    )
    partition_counts = collect_sorted_rows(
        rebalance_for_write(skewed_df, "k").groupBy("k", spark_partition_id()).count()
    )
    assert sum(count for *_, count in partition_counts) == total_rows
    assert max(count for *_, count in partition_counts) < 260_000
    assert [key for key, *_ in partition_counts if key is not None] == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 2, 1), (2, 1, 1), (3, 1, 1)],
        [(1, 1, 5), (1, 2, 1), (2, 3, 2), (2, 4, 1), (3, 1, 7)],
    ],
)
def test_pagerank_matches_reference(spark, links):
    nodes = [1, 2, 3, 4, 5]
    ranks_df = compute_pagerank(
        create_df(spark, {"id": "bigint"}, [(node,) for node in nodes]),
        create_df(
            spark, {"source": "bigint", "target": "bigint", "weight": "bigint"}, links
        ),
    )
    assert dict(ranks_df.collect()) == pytest.approx(page_rank(nodes, links), abs=1e-9)


def test_shortest_paths_follow_long_chains_and_omit_unreachable_pairs(spark):
    edges = [(node, node + 1, 1.5) for node in range(12)] + [
        (0, 12, 100.0),
        (5, 2, 1.0),
        (20, 21, 3.0),
    ]
    paths_df = compute_shortest_paths(
        create_df(
            spark, {"source": "bigint", "target": "bigint", "cost": "double"}, edges
        )
    )
    assert_same_rows(collect_sorted_rows(paths_df), all_pairs_shortest_paths(edges))
