"""Tests for the reports and data dictionary of a built warehouse."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cabstand import jobs
from cabstand.feeds import CSV_FEEDS, FHV, GREEN, TAXI_FEEDS, YELLOW
from cabstand.models.catalog import (
    MODEL_DESCRIPTIONS,
    MissingModel,
    build_data_dictionary,
    get_model_table,
    store_model,
)
from cabstand.plans.queries import build_warehouse, document_models
from cabstand.sources.datasets import read_feeds
from cabstand.storage.files import FileSystem
from cabstand.storage.warehouse import Warehouse
from tests.support import (
    ZONE_ROWS,
    Stop,
    stop,
    make_trip,
    collect_sorted_rows,
    write_tables,
    create_zones_df,
)

FHV_TRIPS = [make_trip(FHV, dropoff="2020-01-15 08:10:00")] * 2


def reopen_with_fresh_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory in a new session, with none of its tables registered in the catalog."""
    return Warehouse(
        warehouse.spark.newSession(), warehouse.root, f"{warehouse.namespace}_later"
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    feeds = {
        "green_trips": [make_trip(GREEN)] * 2,
        "yellow_trips": [make_trip(YELLOW, fare_amount="7")],
        "fhv_trips": FHV_TRIPS,
    }
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), "built")
    build_warehouse(
        spark,
        write_tables(base_dir, taxi_zones=ZONE_ROWS, **feeds),
        warehouse=warehouse,
    )
    return warehouse


def test_report_in_new_session_reads_only_marts(built):
    report_df = jobs.report(
        reopen_with_fresh_catalog(built), 2020, 2020, "2020-01", "2020-01", n=1
    )
    assert collect_sorted_rows(
        report_df, "report", "service_type", "pickup_zone", "quarterly_revenue", "pct90"
    ) == [
        ("fare_percentiles_for_month", "Green", None, None, 10.0),
        ("fare_percentiles_for_month", "Yellow", None, None, 7.0),
        ("nth_slowest_destination", None, "Harbour", None, 600.0),
        ("revenue_for_years", "Green", None, Decimal(12), None),
        ("revenue_for_years", "Yellow", None, Decimal(12), None),
    ]
    scanned_tables = {path.split("/")[-2] for path in report_df.inputFiles()}
    assert scanned_tables == {
        "quarterly_revenue",
        "monthly_fare_percentiles",
        "route_travel_time_p90",
    }


def test_every_model_and_column_has_unique_description(built):
    entries = build_data_dictionary(built).collect()
    assert {
        entry.model: entry.model_description for entry in entries
    } == MODEL_DESCRIPTIONS
    assert len(set(MODEL_DESCRIPTIONS.values())) == 9
    assert all(entry.column_description for entry in entries)
    assert len({(entry.model, entry.column_description) for entry in entries}) == len(
        entries
    )
    assert "pickup_month" not in {entry.column_name for entry in entries}
    view_row_counts = {
        entry.model: entry.row_count for entry in entries if entry.kind == "view"
    }
    assert view_row_counts == {"stage_green": 1, "stage_yellow": 1, "stage_fhv": 2}
    assert (
        "quarterly_revenue",
        "quarterly_revenue",
        "table",
        4,
        "decimal(28,2)",
        2,
    ) in [row[:6] for row in entries]
    assert jobs.document(reopen_with_fresh_catalog(built)).collect() == [
        entry for entry in entries if entry.kind == "table"
    ]


def test_document_models_does_not_recompute_taxi_staging(
    spark, warehouse, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    green_trips = [
        make_trip(GREEN),
        make_trip(GREEN, pickup=None),
        make_trip(GREEN, vendorid=None),
    ] * 2
    input_dir = write_tables(
        tmp_path,
        taxi_zones=ZONE_ROWS,
        green_trips=green_trips,
        yellow_trips=[make_trip(YELLOW, pulocationid=None)],
    )
    raw_dfs = read_feeds(spark, input_dir, CSV_FEEDS)
    instrumented_dfs = raw_dfs | {
        feed: raw_dfs[feed].mapInArrow(count_rows, raw_dfs[feed].schema)
        for feed in TAXI_FEEDS
    }
    monkeypatch.setattr(
        "cabstand.plans.queries.read_feeds", lambda *_args: instrumented_dfs
    )

    entries = document_models(spark, input_dir, warehouse).collect()
    assert rows_read.value == len(green_trips) + 1
    row_counts = {entry.model: entry.row_count for entry in entries}
    assert [
        row_counts[model]
        for model in ("stage_green", "stage_yellow", "stage_fhv", "trip_facts")
    ] == [2, 1, 0, 2]
    assert entries == build_data_dictionary(warehouse).collect()


def test_skipped_model_is_documented_with_previous_row_count(
    spark, warehouse, tmp_path, built
):
    store_model(
        warehouse,
        "quarterly_revenue",
        get_model_table(built, "quarterly_revenue").read(),
    )
    invalid_data_dir = write_tables(
        tmp_path, taxi_zones=ZONE_ROWS, green_trips=[make_trip(GREEN, dolocationid="9")]
    )
    row_counts = dict(
        collect_sorted_rows(
            document_models(spark, invalid_data_dir, warehouse), "model", "row_count"
        )
    )
    assert (row_counts["stage_green"], row_counts["quarterly_revenue"]) == (1, 2)


def test_skipped_models_are_logged_and_return_no_rows(
    spark, warehouse, tmp_path, caplog
):
    invalid_data_dir = write_tables(
        tmp_path,
        taxi_zones=ZONE_ROWS,
        green_trips=[make_trip(GREEN, dolocationid="9")],
        fhv_trips=FHV_TRIPS,
    )
    documented_models = {
        entry.model
        for entry in document_models(spark, invalid_data_dir, warehouse).collect()
    }
    assert MODEL_DESCRIPTIONS.keys() - documented_models == {
        "trip_facts",
        "quarterly_revenue",
        "monthly_fare_percentiles",
    }
    report_df = jobs.report(warehouse, 2020, 2020, "2020-01", "2020-01", n=1)
    assert collect_sorted_rows(report_df, "report", "quarterly_revenue") == [
        ("nth_slowest_destination", None)
    ]
    assert "quarterly_revenue is not built" in caplog.text
    with pytest.raises(MissingModel, match="monthly_fare_percentiles"):
        jobs.fare_percentiles(warehouse, "2020-01")


def test_interrupted_overwrite_is_recovered_only_by_writer_and_keeps_descriptions(
    spark, warehouse, monkeypatch
):
    store_model(warehouse, "zone_dimension", create_zones_df(spark))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(FileSystem, "rename", stop)
        store_model(warehouse, "zone_dimension", create_zones_df(spark).limit(2))
    assert build_data_dictionary(warehouse).isEmpty()
    get_model_table(warehouse, "zone_dimension").read()
    entries = collect_sorted_rows(
        build_data_dictionary(warehouse).dropna(), "row_count", "model_description"
    )
    assert entries == [(2, MODEL_DESCRIPTIONS["zone_dimension"])] * 4
