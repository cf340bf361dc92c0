from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from cabstand.feeds import FHV, GREEN, YELLOW
from cabstand.models import marts, queries, sql
from cabstand.models.facts import fhv_facts, trip_facts
from cabstand.models.inputs import read_taxi_facts
from cabstand.models.staging import (
    LOCATION_TIME_COLUMNS,
    TAXI_COLUMNS,
    stage_fhv,
    stage_taxi,
)
from cabstand.models.zones import build_zone_dimension
from cabstand.sources.datasets import read_table
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    create_raw_trips_df,
    make_trip,
    collect_sorted_rows,
    create_zones_df,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.stage_green, sql.STAGE_GREEN_SQL),
        (queries.stage_yellow, sql.STAGE_YELLOW_SQL),
        (queries.stage_fhv, sql.STAGE_FHV_SQL),
        (queries.trip_facts, sql.TRIP_FACTS_SQL),
        (queries.fhv_facts, sql.FHV_FACTS_SQL),
        (queries.quarterly_revenue, sql.QUARTERLY_REVENUE_SQL),
        (queries.monthly_fare_percentiles, sql.MONTHLY_FARE_PERCENTILES_SQL),
        (queries.route_travel_time_p90, sql.ROUTE_TRAVEL_TIME_P90_SQL),
    ],
)
def test_model_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def create_green_facts_df(spark, *trips):
    return trip_facts(
        {GREEN: stage_taxi(create_raw_trips_df(spark, GREEN, *trips), GREEN)},
        create_zones_df(spark),
    )


@pytest.mark.parametrize("feed", [GREEN, YELLOW])
def test_staging_column_subset_matches_full_staging(spark, awkward_dir, feed):
    raw_df = read_table(spark, awkward_dir, f"{feed.service}_trips")
    staged_rows = stage_taxi(raw_df, feed).collect()
    for column in TAXI_COLUMNS[1:]:
        subset_df = stage_taxi(raw_df.repartition(3), feed, ["tripid", column])
        assert dict(subset_df.collect()) == {
            row.tripid: row[column] for row in staged_rows
        }


def test_deduplication_runs_before_unknown_zone_filter(spark):
    unknown_zone_trip = make_trip(
        GREEN, dropoff="2020-01-15 08:05:00", dolocationid="264"
    )
    assert (
        create_green_facts_df(
            spark, unknown_zone_trip, make_trip(GREEN, dropoff="2020-01-15 08:10:00")
        ).count()
        == 0
    )


def test_yoy_growth_requires_nonzero_revenue_in_previous_year(spark):
    totals = {2015: "0", 2016: "5", 2018: "200", 2019: "50"}
    trips = [
        make_trip(GREEN, f"{year}-02-01 10:00:00", total_amount=total)
        for year, total in totals.items()
    ]
    revenue_df = marts.quarterly_revenue(
        create_green_facts_df(spark, *trips, make_trip(GREEN, None))
    )
    assert collect_sorted_rows(
        revenue_df, "year", "quarterly_revenue", "yoy_growth", "yoy_growth_fixed"
    ) == [
        (None, Decimal(12), None, None),
        (2015, Decimal(0), None, None),
        (2016, Decimal(5), None, None),
        (2018, Decimal(200), None, None),
        (2019, Decimal(50), -75.0, 0.25),
    ]


def test_fare_percentiles_interpolate_between_valid_fares(spark):
    trips = [
        make_trip(GREEN, vendorid=str(i), fare_amount=fare)
        for i, fare in enumerate(["1.00", "2.55", "0", "-3"])
    ]
    disputed_trip = make_trip(GREEN, vendorid="9", payment_type=4)
    (percentiles,) = collect_sorted_rows(
        marts.monthly_fare_percentiles(
            create_green_facts_df(spark, *trips, disputed_trip)
        ),
        "pct90",
        "pct97",
    )
    assert percentiles == pytest.approx((2.395, 2.5035))


def test_zones_with_same_name_are_aggregated_separately(spark):
    fast_trip = make_trip(FHV, dropoff="2020-01-15 08:01:40", pulocationid="1")
    slow_trip = make_trip(FHV, dropoff="2020-01-15 08:03:20", pulocationid="2")
    facts_df = fhv_facts(
        stage_fhv(create_raw_trips_df(spark, FHV, fast_trip, fast_trip, slow_trip)),
        create_zones_df(spark),
    )
    assert collect_sorted_rows(
        marts.route_travel_time_p90(facts_df, create_zones_df(spark)),
        "pickup_zone",
        "pct90",
    ) == [("Harbour", 200.0)]


def test_staging_test_run_applies_row_limit_to_each_staged_view(spark, sample_dir):
    all_rows = Counter(
        collect_sorted_rows(queries.staging_test_run(spark, sample_dir, test_run=False))
    )
    limited_rows = collect_sorted_rows(queries.staging_test_run(spark, sample_dir))
    assert Counter(row[0] for row in limited_rows) == {
        "stage_green": 100,
        "stage_yellow": 100,
        "stage_fhv": 100,
    }
    assert Counter(limited_rows) <= all_rows
    assert spark.table("stage_yellow").count() == 100


def test_zone_dimension_preserves_edge_case_strings(warehouse, tmp_path):
    lookup_path = tmp_path / "zones.csv"
    lookup_path.write_text(
        'LocationID,Borough,Zone,service_zone\n1,NA," Café, ""Old"" ",Boro boro Boro\n2,N/A,007,""\n'
    )
    for _ in range(2):
        dimension_df = build_zone_dimension(warehouse, str(lookup_path))
    assert collect_sorted_rows(dimension_df) == [
        (1, "NA", ' Café, "Old" ', "Green boro Green"),
        (2, "N/A", "007", ""),
    ]


def test_revenue_plan_scans_each_feed_once_and_broadcasts_zones(spark, sample_dir):
    plan = get_physical_plan(
        marts.quarterly_revenue(read_taxi_facts(spark, sample_dir, "total_amount"))
    )
    assert plan.count("row_number(), 1, Partial") == 2
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_facts_plan_prunes_unused_amount_columns(spark, sample_dir):
    facts_df = read_taxi_facts(spark, sample_dir).select(*LOCATION_TIME_COLUMNS)
    assert "amount" not in get_physical_plan(facts_df)
