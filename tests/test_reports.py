from __future__ import annotations

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cabstand import jobs
from cabstand.feeds import AMOUNT_TYPE, FHV, GREEN, TIMESTAMP_TYPE
from cabstand.reports import facts, queries, sql
from cabstand.reports import raw_trips as reports
from cabstand.sources.datasets import get_table_path
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    create_raw_trips_df,
    run_sql,
    make_trip,
    collect_sorted_rows,
    create_zones_df,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.distance_segments, sql.DISTANCE_SEGMENTS_SQL),
        (queries.trip_time_bounds, sql.TRIP_TIME_BOUNDS_SQL),
        (queries.trips_per_month, sql.TRIPS_PER_MONTH_SQL),
        (queries.longest_distance_trip, sql.LONGEST_DISTANCE_TRIP_SQL),
        (queries.high_revenue_zones, sql.HIGH_REVENUE_ZONES_SQL),
        (queries.largest_tip, sql.LARGEST_TIP_SQL),
        (queries.distinct_pickup_locations, sql.DISTINCT_PICKUP_LOCATIONS_SQL),
        (queries.zero_fare_trips, sql.ZERO_FARE_TRIPS_SQL),
        (queries.active_vendors, sql.ACTIVE_VENDORS_SQL),
        (queries.trips_on_day, sql.TRIPS_ON_DAY_SQL),
        (queries.longest_duration_hours, sql.LONGEST_DURATION_HOURS_SQL),
        (
            queries.trips_with_zones_and_durations,
            sql.TRIPS_WITH_ZONES_AND_DURATIONS_SQL,
        ),
        (queries.longest_pickup_streaks, sql.LONGEST_PICKUP_STREAKS_SQL),
        (queries.fhv_base_activity, sql.FHV_BASE_ACTIVITY_SQL),
        (queries.average_trip_minutes, sql.AVERAGE_TRIP_MINUTES_SQL),
        (queries.recent_trips, sql.RECENT_TRIPS_SQL),
        (queries.trips_with_fare_percentiles, sql.TRIPS_WITH_FARE_PERCENTILES_SQL),
        (queries.monthly_zone_revenue, sql.MONTHLY_ZONE_REVENUE_SQL),
        (queries.borough_flows_by_service, sql.BOROUGH_FLOWS_BY_SERVICE_SQL),
        (queries.busiest_routes_per_month, sql.BUSIEST_ROUTES_PER_MONTH_SQL),
        (queries.hourly_zone_demand, sql.HOURLY_ZONE_DEMAND_SQL),
        (queries.peak_trips_in_progress, sql.PEAK_TRIPS_IN_PROGRESS_SQL),
        (queries.payment_and_tip_mix, sql.PAYMENT_AND_TIP_MIX_SQL),
        (queries.revenue_for_years, sql.REVENUE_FOR_YEARS_SQL),
        (queries.fare_percentiles_for_month, sql.FARE_PERCENTILES_FOR_MONTH_SQL),
        (queries.nth_slowest_destination, sql.NTH_SLOWEST_DESTINATION_SQL),
    ],
)
def test_report_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_revenue_for_years_is_sorted(spark, sample_dir):
    _, expected = run_sql(sample_dir, sql.REVENUE_FOR_YEARS_SQL)
    assert [
        row[:3] for row in queries.revenue_for_years(spark, sample_dir).collect()
    ] == [row[:3] for row in expected]


def test_active_vendors_is_read_only_and_returns_same_rows_with_partition_pruning(
    spark, warehouse, awkward_dir
):
    unpartitioned_rows = collect_sorted_rows(
        queries.active_vendors(spark, awkward_dir, warehouse=warehouse)
    )
    assert warehouse.describe().isEmpty()
    jobs.partition_by_dropoff(
        warehouse, get_table_path(awkward_dir, "yellow_parquet_trips")
    )
    partitioned_df = queries.active_vendors(spark, awkward_dir, warehouse=warehouse)
    assert re.search(
        r"PartitionFilters: \[[^]]*dropoff_date", get_physical_plan(partitioned_df)
    )
    assert collect_sorted_rows(partitioned_df) == unpartitioned_rows


def create_green_trips_df(spark, *trips):
    return GREEN.without_prefix(create_raw_trips_df(spark, GREEN, *trips))


def test_distance_segments_include_upper_bound_and_require_pickup_and_dropoff_in_range(
    spark,
):
    start = "2020-01-01 00:00:00"
    end = "2020-01-31 23:59:59"
    distances = ["-1", "1", "1.01", "3", "7", "10", "10.01", None]
    in_range = [
        make_trip(GREEN, start, end, trip_distance=miles) for miles in distances
    ]
    out_of_range = [
        make_trip(GREEN, "2019-12-31 23:59:59", end),
        make_trip(GREEN, start, "2020-02-01 00:00:00"),
        make_trip(GREEN, start),
    ]
    segments_df = reports.distance_segments(
        create_green_trips_df(spark, *in_range, *out_of_range),
        date(2020, 1, 1),
        date(2020, 1, 31),
    )
    assert collect_sorted_rows(segments_df) == [(2, 2, 1, 1, 1)]


def test_longest_distance_trip_breaks_ties_by_earliest_pickup(spark):
    days_and_distances = [
        (None, "9"),
        ("2020-01-03", "9"),
        ("2020-01-02", "9"),
        ("2020-01-01", "8.99"),
        ("2019-01-01", None),
    ]
    trips_df = create_green_trips_df(
        spark,
        *(
            make_trip(GREEN, day, trip_distance=miles)
            for day, miles in days_and_distances
        ),
    )
    assert collect_sorted_rows(reports.longest_distance_trip(trips_df)) == [
        (date(2020, 1, 2), Decimal(9))
    ]


def test_negative_zero_counts_as_zero_fare_when_read_from_file(spark, warehouse):
    fares_df = create_df(
        spark,
        {"fare_amount": "double"},
        zip([-0.0, -0.0, 0.0, 1e-300, None, float("nan")]),
    )
    assert collect_sorted_rows(
        reports.zero_fare_trips(warehouse.table("fares").replace(fares_df))
    ) == [(3,)]


def test_base_numbers_are_normalized_for_case_and_whitespace(spark):
    def make_fhv_trip(
        dispatching_base: str | None, affiliated_base: str | None, **fields
    ) -> dict:
        return make_trip(
            FHV,
            dispatching_base_num=dispatching_base,
            affiliated_base_number=affiliated_base,
            **fields,
        )

    trips = [
        make_fhv_trip("B1", "b1 ", sr_flag="1"),
        make_fhv_trip(" b1", "B2", dolocationid="264"),
        make_fhv_trip("B1", "", pulocationid=None),
    ]
    activity_df = reports.fhv_base_activity(
        create_raw_trips_df(
            spark, FHV, *trips, make_fhv_trip("", "B1"), make_fhv_trip(None, "B1")
        ),
        create_zones_df(spark),
    )
    assert collect_sorted_rows(activity_df) == [("B1", date(2020, 1, 1), 3, 1, 1, 1)]


def test_tip_rates_are_weighted_by_fare_and_exclude_refunds(spark):
    columns = {
        "service_type": "string",
        "pickup_datetime": TIMESTAMP_TYPE,
        "payment_type_description": "string",
    }
    payments = [
        ("Card", "10", "4"),
        ("Card", "30", "0"),
        ("Card", "-10", "-4"),
        ("Cash", "0", "1"),
    ]
    trips_df = create_df(
        spark,
        columns | {"fare_amount": AMOUNT_TYPE, "tip_amount": AMOUNT_TYPE},
        [("Green", None, *payment) for payment in payments],
    )
    assert collect_sorted_rows(facts.payment_and_tip_mix(trips_df)) == [
        ("Green", None, "Card", 3, 0.75, 0.1),
        ("Green", None, "Cash", 1, 0.25, None),
    ]


def test_fare_percentiles_for_month_filters_before_any_shuffle(spark, sample_dir):
    pre_shuffle_plan = get_physical_plan(
        queries.fare_percentiles_for_month(spark, sample_dir)
    ).rpartition("Partial")[2]
    assert re.search(r"Filter .*year\(.*= 2020", pre_shuffle_plan)


def test_high_revenue_zones_groups_by_name_and_uses_exclusive_threshold(spark):
    totals = [("1", "60"), ("2", "40.01"), ("3", "100"), ("999", "70"), (None, "70")]
    trips_df = create_raw_trips_df(
        spark,
        GREEN,
        *(
            make_trip(GREEN, pulocationid=zone, total_amount=total)
            for zone, total in totals
        ),
    )
    result_df = reports.high_revenue_zones(
        GREEN.without_prefix(trips_df), create_zones_df(spark), date(2020, 1, 15), 100
    )
    assert collect_sorted_rows(result_df) == [
        (None, Decimal(140)),
        ("Harbour", Decimal("100.01")),
    ]


def test_least_used_zone_accepts_string_lookup_keys_and_breaks_ties_by_name(spark):
    trips_df = create_df(
        spark, {"pulocationid": "bigint"}, [(1,), (2,), (12,), (42,), (None,)]
    )
    lookup_df = create_zones_df(spark).selectExpr(
        "if(locationid = 3, 'n/a', string(locationid)) AS locationid", "borough", "zone"
    )
    assert collect_sorted_rows(reports.least_used_pickup_zone(trips_df, lookup_df)) == [
        ("NA", 1)
    ]


def test_reports_can_be_filtered_by_zone_name(spark, awkward_dir):
    assert collect_sorted_rows(
        queries.largest_tip(spark, awkward_dir, zone="NA"), "pickup_zone"
    ) == [("NA",)]
    slowest_df = queries.nth_slowest_destination(
        spark, awkward_dir, n=1, zones=["Harbour"]
    )
    assert collect_sorted_rows(slowest_df, "pickup_zone") == [("Harbour",)]


def test_days_back_precedence_is_argument_then_env_var_then_default(spark, monkeypatch):
    pickups = [
        (str(date.today() - timedelta(days=days_ago)),)
        for days_ago in (-400, 3, 8, 20, 32)
    ]
    trips_df = create_df(
        spark, {"pickup_datetime": TIMESTAMP_TYPE}, [*pickups, (None,)]
    )
    monkeypatch.delenv("DAYS_BACK", raising=False)
    assert facts.recent_trips(trips_df).count() == 4
    monkeypatch.setenv("DAYS_BACK", "10")
    assert facts.recent_trips(trips_df).count() == 3
    assert facts.recent_trips(trips_df, days_back=0).count() == 1
