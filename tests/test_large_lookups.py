"""Tests that queries return the same results when their lookup tables are too large to broadcast."""

from __future__ import annotations

import pytest

from cabstand.analytics.queries import fastest_zone_paths, zone_flow_rank
from cabstand.feeds import GREEN
from cabstand.maintenance.merging import (
    merge_new_trips,
    get_monthly_table,
    compute_totals_per_file,
)
from cabstand.models.queries import quarterly_revenue
from cabstand.operators import lookups
from cabstand.quality.queries import quality_report
from cabstand.session import tuned
from cabstand.sources.datasets import read_table
from cabstand.storage.warehouse import Warehouse
from cabstand.streaming.queries import stream_slow_trip_alerts
from tests.support import assert_same_rows, collect_sorted_rows


def merged_files(spark, data_dir):
    table = get_monthly_table(Warehouse.scratch(spark), "trips")
    merge_new_trips(
        table, read_table(spark, data_dir, "green_trips"), GREEN, file_by_file=True
    )
    return compute_totals_per_file(table)


@pytest.mark.parametrize(
    "query",
    [
        quarterly_revenue,
        quality_report,
        merged_files,
        zone_flow_rank,
        fastest_zone_paths,
        stream_slow_trip_alerts,
    ],
)
def test_shuffle_join_matches_broadcast_join(spark, awkward_dir, monkeypatch, query):
    broadcast_rows = collect_sorted_rows(query(spark, awkward_dir))
    monkeypatch.setattr(
        lookups, "estimated_bytes", lambda _df: lookups.BROADCAST_LIMIT_BYTES + 1
    )
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(collect_sorted_rows(query(spark, awkward_dir)), broadcast_rows)
