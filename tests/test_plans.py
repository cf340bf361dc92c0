from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from cabstand.feeds import CSV_FEEDS, GREEN, YELLOW
from cabstand.maintenance.merging import get_monthly_table
from cabstand.models import marts
from cabstand.models.catalog import read_model, store_model
from cabstand.plans import queries, sql
from cabstand.plans.build import build_models
from cabstand.plans.end_to_end import run_revenue_pipeline
from cabstand.plans.refresh import refresh_revenue
from cabstand.storage.tables import Table
from tests.support import (
    Stop,
    assert_matches_sql,
    create_raw_trips_df,
    stop,
    make_trip,
    collect_sorted_rows,
    write_csv,
    create_zones_df,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.build_warehouse, sql.BUILD_SUMMARY_SQL),
        (queries.report_stored_marts, sql.MART_REPORTS_SQL),
        (queries.refresh_revenue_incrementally, sql.REVENUE_BEFORE_AND_AFTER_SQL),
    ],
)
def test_job_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.fixture
def raw(spark):
    return {
        feed: create_raw_trips_df(spark, feed, make_trip(feed)) for feed in CSV_FEEDS
    }


def test_check_error_skips_downstream_models_and_preserves_their_data(
    spark, warehouse, raw
):
    warning_sources = raw | {
        YELLOW: create_raw_trips_df(
            spark, YELLOW, make_trip(YELLOW, dolocationid="999")
        )
    }
    assert (
        collect_sorted_rows(
            build_models(warehouse, warning_sources, create_zones_df(spark)), "status"
        )
        == [("built",)] * 9
    )

    failing_sources = raw | {
        GREEN: create_raw_trips_df(spark, GREEN, make_trip(GREEN, dolocationid="999"))
    }
    skipped_df = build_models(
        warehouse, failing_sources, create_zones_df(spark)
    ).filter("status = 'skipped'")
    assert dict(collect_sorted_rows(skipped_df, "model", "row_count")) == dict.fromkeys(
        ["trip_facts", "quarterly_revenue", "monthly_fare_percentiles"]
    )
    assert collect_sorted_rows(
        warehouse.table("trip_facts").read(), "service_type"
    ) == [("Green",)]


def test_build_reads_each_taxi_feed_once(spark, warehouse, raw):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_sources = raw | {
        GREEN: raw[GREEN].mapInArrow(count_rows, raw[GREEN].schema)
    }
    build_models(
        warehouse, instrumented_sources, create_zones_df(spark), select="trip_facts"
    )
    assert rows_read.value == 1


@pytest.fixture
def fact_reads(spark, monkeypatch):
    """Return an accumulator that counts rows read from the ``trip_facts`` table stored by a build."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_store_model(warehouse, model, df):
        stored_df = store_model(warehouse, model, df)
        return (
            stored_df.mapInArrow(count_rows, stored_df.schema)
            if model == "trip_facts"
            else stored_df
        )

    monkeypatch.setattr("cabstand.plans.build.store_model", instrumented_store_model)
    return rows_read


def test_both_taxi_marts_are_built_from_single_fact_scan(
    spark, warehouse, raw, fact_reads
):
    edge_cases = [
        *[{}] * 9,
        *({"fare_amount": fare} for fare in (None, "0", "-5", "20", "20", "35.01")),
        *(
            {"trip_distance": distance, "fare_amount": "50"}
            for distance in (None, "0", "-1", "0.01")
        ),
        *({"payment_type": code, "fare_amount": "20"} for code in (None, 2, 4)),
        *(
            {"total_amount": total}
            for total in (None, "-12", "9999999999999999.99", "9999999999999999.99")
        ),
    ]
    green_trips = [
        make_trip(GREEN, f"2020-01-15 08:00:{second:02}", **fields)
        for second, fields in enumerate(edge_cases)
    ]
    green_trips += [
        make_trip(GREEN, pickup)
        for pickup in (None, "1500-02-03 04:05:06", "2019-03-31 23:59:59")
    ]
    green_trips += [
        make_trip(GREEN, "2020-04-01 00:00:00", fare_amount=None, total_amount=None)
    ]
    build_models(
        warehouse,
        raw | {GREEN: create_raw_trips_df(spark, GREEN, *green_trips, *green_trips)},
        create_zones_df(spark),
    )

    facts_df = read_model(warehouse, "trip_facts")
    assert fact_reads.value == facts_df.count() == len(green_trips) + 1
    for mart in (marts.quarterly_revenue, marts.monthly_fare_percentiles):
        stored_df = read_model(warehouse, mart.__name__)
        expected_df = mart(facts_df)
        assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
            expected_df.dtypes,
            collect_sorted_rows(expected_df),
        )


@pytest.mark.parametrize(
    "green, facts",
    [
        ([], 0),
        (
            [
                make_trip(GREEN),
                make_trip(GREEN, vendorid="2"),
                make_trip(GREEN, None, fare_amount=None),
            ]
            * 2,
            3,
        ),
    ],
)
def test_facts_are_counted_and_aggregated_in_single_scan(
    spark, warehouse, raw, fact_reads, green, facts
):
    sources = raw | {
        GREEN: create_raw_trips_df(spark, GREEN, *green),
        YELLOW: create_raw_trips_df(spark, YELLOW),
    }
    summary_df = build_models(
        warehouse, sources, create_zones_df(spark), select="quarterly_revenue"
    )
    assert (
        dict(collect_sorted_rows(summary_df, "model", "row_count"))["trip_facts"]
        == facts
    )
    assert fact_reads.value == facts


def test_select_builds_only_model_and_upstream_dependencies(spark, warehouse, raw):
    summary_df = build_models(
        warehouse, raw, create_zones_df(spark), select="fhv_facts"
    )
    assert dict(collect_sorted_rows(summary_df, "model", "row_count")) == {
        "stage_fhv": 1,
        "zone_dimension": 7,
        "fhv_facts": 1,
    }
    assert not warehouse.table("trip_facts").has_files()
    with pytest.raises(ValueError, match="no model"):
        build_models(warehouse, raw, create_zones_df(spark), select="profits")


def test_late_arriving_rows_replace_deduplicated_rows_and_restate_growth(
    spark, warehouse, monkeypatch
):
    def refresh(*trips):
        revenue_df = refresh_revenue(
            warehouse,
            {GREEN: create_raw_trips_df(spark, GREEN, *trips)},
            create_zones_df(spark),
        )
        return collect_sorted_rows(
            revenue_df, "year", "quarterly_revenue", "yoy_growth"
        )

    def make_green_trip(day: str, total: str, **fields) -> dict:
        return make_trip(GREEN, f"{day} 08:00:00", total_amount=total, **fields)

    initial_trips = [
        make_green_trip("2018-01-01", "5"),
        make_green_trip("2019-01-01", "10"),
        make_green_trip("2020-02-01", "30"),
    ]
    assert refresh(*initial_trips) == [
        (2018, Decimal(5), None),
        (2019, Decimal(10), 100.0),
        (2020, Decimal(30), 200.0),
    ]
    facts_table = get_monthly_table(warehouse, "incremental_trip_facts")
    february_files = collect_sorted_rows(
        facts_table.read_partitions([date(2020, 2, 1)]), "_metadata.file_path"
    )

    late_trips = [
        make_green_trip(
            "2018-01-01", "5", dropoff="2018-01-01 08:01:00", dolocationid="264"
        ),
        make_green_trip("2019-03-01", "10"),
    ]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "overwrite_partitions", stop)
        refresh(*late_trips)
    for _ in range(2):
        assert refresh(*late_trips) == [
            (2019, Decimal(20), None),
            (2020, Decimal(30), 50.0),
        ]
    assert facts_table.read().count() == 3
    assert (
        collect_sorted_rows(
            facts_table.read_partitions([date(2020, 2, 1)]), "_metadata.file_path"
        )
        == february_files
    )


def test_revenue_pipeline_is_idempotent(spark, warehouse, tmp_path):
    write_csv(tmp_path / "in/green_tripdata_2020-01.csv", GREEN, make_trip(GREEN))
    write_csv(
        tmp_path / "in/green_tripdata_2020-02.csv",
        GREEN,
        make_trip(GREEN, fare_amount="1", total_amount="2"),
    )
    write_csv(
        tmp_path / "in/yellow_tripdata_2020-01.csv", YELLOW, make_trip(YELLOW), ""
    )
    for _ in range(2):
        revenue_df, load_results = run_revenue_pipeline(
            warehouse,
            str(tmp_path / "in"),
            str(tmp_path / "lake"),
            create_zones_df(spark),
        )
    assert collect_sorted_rows(revenue_df) == [
        (2020, 1, "Green", Decimal(12), None, None)
    ]
    assert [result.status for result in load_results] == ["loaded", "loaded", "failed"]
