from __future__ import annotations

from datetime import date

import pytest

from cabstand.feeds import GREEN
from cabstand.quality import amounts, queries, raw_feeds, sql
from cabstand.quality.checks import (
    ERROR,
    AcceptedValues,
    ForeignKey,
    NotNull,
    Unique,
    run_checks,
    find_violations,
)
from cabstand.quality.profile import profile_columns
from tests.support import (
    assert_matches_sql,
    create_df,
    create_raw_trips_df,
    make_trip,
    collect_sorted_rows,
    create_zones_df,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_report, sql.QUALITY_REPORT_SQL),
        (queries.check_unique_trips, sql.REPEATED_TRIPS_SQL),
        (queries.check_not_null_trips, sql.INCOMPLETE_TRIPS_SQL),
        (queries.check_zone_relationships, sql.UNKNOWN_LOCATIONS_SQL),
        (queries.check_accepted_codes, sql.UNDOCUMENTED_CODES_SQL),
        (queries.reconcile_raw_to_facts, sql.RAW_TO_FACTS_RECONCILIATION_SQL),
        (queries.compare_trip_keys, sql.TRIP_KEY_COMPARISON_SQL),
        (queries.profile_trip_columns, sql.TRIP_COLUMN_PROFILES_SQL),
        (queries.daily_trip_calendar, sql.DAILY_TRIP_CALENDAR_SQL),
        (queries.check_amount_totals, sql.UNBALANCED_TOTALS_SQL),
        (queries.match_refunds, sql.MATCHED_REFUNDS_SQL),
        (queries.resent_trips, sql.RESENT_TRIPS_SQL),
    ],
)
def test_audit_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.fixture
def checks(spark):
    return [
        Unique("unique", "id"),
        NotNull("filled", "id"),
        AcceptedValues("accepted", "id", [1, 2]),
        ForeignKey("known", "id", create_zones_df(spark), "locationid", severity=ERROR),
    ]


def test_each_check_type_finds_and_counts_violations(spark, checks):
    df = create_df(
        spark,
        {"id": "bigint"},
        [(value,) for value in (1, 264, 900, 900, 900, None, None)],
    )
    assert collect_sorted_rows(find_violations(df, checks)) == [
        ("accepted", "264", 1),
        ("accepted", "900", 3),
        ("filled", "null", 2),
        ("known", "900", 3),
        ("unique", "900", 3),
    ]
    assert collect_sorted_rows(
        run_checks(df, checks), "check_name", "failures", "status"
    ) == [
        ("accepted", 2, "warn"),
        ("filled", 2, "warn"),
        ("known", 3, "error"),
        ("unique", 1, "warn"),
    ]


def test_empty_table_passes_all_checks_and_can_be_profiled(spark, checks):
    empty_df = create_df(spark, {"id": "int"}, [])
    assert (
        collect_sorted_rows(
            run_checks(empty_df, checks), "failures", "status", "rows_checked"
        )
        == [(0, "pass", 0)] * 4
    )
    assert collect_sorted_rows(profile_columns({"empty": empty_df})) == [
        ("empty", "id", 0, 0, None, None, None, None, None)
    ]


def test_each_charge_matches_at_most_one_refund_of_same_amount(spark):
    trips = [
        make_trip(GREEN, total_amount=total)
        for total in ("10", "-10", "-10", "7", "-8", "0", None)
    ]
    (monthly_summary,) = collect_sorted_rows(
        amounts.matched_refunds({GREEN: create_raw_trips_df(spark, GREEN, *trips)})
    )
    assert monthly_summary[2:] == (3, 1, 28, 10)


def create_green_sources(spark, *trips):
    return {GREEN: create_raw_trips_df(spark, GREEN, *trips)}


def test_null_component_counts_as_zero_and_null_total_is_not_flagged(spark):
    totals_and_tips = [
        ("12", "2"),
        ("10", None),
        ("12.50", "2"),
        ("9", None),
        (None, "2"),
    ]
    sources = create_green_sources(
        spark,
        *(
            make_trip(GREEN, total_amount=total, tip_amount=tip)
            for total, tip in totals_and_tips
        ),
    )
    assert collect_sorted_rows(amounts.find_unbalanced_totals(sources)) == [
        ("green", "green_tripdata_2020-01.csv", "1", 5, 1, 1, -0.5)
    ]


def test_resent_trip_is_compared_with_previous_version_even_if_total_is_null(spark):
    files = {
        "a": [("1", "10"), ("2", None)],
        "b": [("1", "10"), ("1", "4"), ("2", "7")],
        "c": [("1", None)],
    }
    trips = [
        make_trip(GREEN, filename=name, vendorid=vendor_id, total_amount=total)
        for name in files
        for vendor_id, total in files[name]
    ]
    resent_df = amounts.summarize_resent_trips(
        create_green_sources(spark, *trips)
    ).drop("service")
    assert collect_sorted_rows(resent_df) == [
        ("a", 2, 0, 0, 0),
        ("b", 0, 1, 1, 7),
        ("c", 0, 0, 1, -10),
    ]


def test_reconciliation_assigns_each_raw_row_to_one_category(spark):
    vendors_and_dropoffs = [
        (None, "3"),
        ("1", "3"),
        ("1", "12"),
        ("2", "264"),
        ("3", "999"),
        ("4", None),
    ]
    sources = create_green_sources(
        spark,
        *(
            make_trip(GREEN, vendorid=vendor_id, dolocationid=dropoff_id)
            for vendor_id, dropoff_id in vendors_and_dropoffs
        ),
    )
    reconciliation_df = raw_feeds.reconcile_raw_to_facts(
        sources, create_zones_df(spark)
    )
    assert collect_sorted_rows(reconciliation_df) == [
        ("Green", date(2020, 1, 1), 6, 1, 1, 2, 1, 1)
    ]


def test_wider_keys_distinguish_more_trips_unless_concatenated_fields_collide(spark):
    records = [
        ("1", "23", "10"),
        ("1", "23", "10"),
        ("1", "23", "11"),
        ("12", "3", "10"),
        (None, "3", None),
    ]
    trips = [
        make_trip(
            GREEN, pulocationid=pickup_id, dolocationid=dropoff_id, fare_amount=fare
        )
        for pickup_id, dropoff_id, fare in records
    ]
    assert collect_sorted_rows(
        raw_feeds.compare_trip_keys(create_green_sources(spark, *trips))
    ) == [("green", 5, 1, 3, 4, 2)]


def test_calendar_includes_days_without_trips(spark):
    pickups = [
        "2020-02-27 23:59:59",
        "2020-02-28 00:00:00",
        "2020-03-01 23:59:59",
        "2020-03-01 23:59:59",
        None,
    ]
    sources = create_green_sources(
        spark, *(make_trip(GREEN, pickup) for pickup in pickups)
    )
    calendar_df = raw_feeds.build_daily_trip_calendar(
        sources, date(2020, 2, 28), date(2020, 3, 1)
    )
    assert collect_sorted_rows(calendar_df, "day_no", "trips") == [
        (1, 1),
        (2, 0),
        (3, 2),
    ]
