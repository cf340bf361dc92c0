from __future__ import annotations

import os
import re

import pytest

from cabstand import jobs
from cabstand.cli import build_parser, main
from cabstand.feeds import CSV_FEEDS, FHV
from cabstand.plans.build import TABLES
from cabstand.sources.datasets import get_table_path
from tests.support import get_physical_plan, make_trip, collect_sorted_rows, write_csv


@pytest.fixture
def run(warehouse):
    def run_cli(*args) -> int:
        return main(
            [
                *map(str, args),
                "--warehouse",
                warehouse.root,
                "--namespace",
                warehouse.namespace,
            ]
        )

    return run_cli


def test_cli_options_match_function_parameters():
    parse = build_parser().parse_args
    assert parse(
        ["query", "revenue-for-years", "data", "--years", "2020", "2021"]
    ).years == [2020, 2021]
    assert (
        parse(["query", "staging-test-run", "data", "--no-test-run"]).test_run is False
    )
    assert (
        parse(["load-month", "in", "green", "2020", "1", "--warehouse", "out"]).month
        == 1
    )
    with pytest.raises(SystemExit):
        parse(["load-month", "in", "green", "2020", "1"])


def test_query_prints_result_or_writes_parquet(spark, awkward_dir, tmp_path, capsys):
    assert main(["query", "trips-on-day", awkward_dir, "--day", "1999-01-01"]) == 0
    assert "started_and_ended" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "trips-on-day",
                awkward_dir,
                "--day",
                "1999-01-01",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(0, 0)]


def test_load_compact_and_build_end_to_end(run, warehouse, tmp_path):
    source_dir = tmp_path / "in"
    lake_dir = os.path.relpath(tmp_path / "lake")
    zone_file = tmp_path / "zones.csv"
    for feed in CSV_FEEDS:
        write_csv(
            source_dir / f"{feed.service}_tripdata_2020-01.csv.gz",
            feed,
            make_trip(feed),
        )
    assert run("warehouse-load", source_dir, lake_dir, "green") == 0
    assert (
        run("warehouse-load", source_dir, lake_dir, "yellow", "--first", "2020-01") == 0
    )
    assert run("land-fhv", source_dir, lake_dir, "2020-01") == 0
    assert run("compact", "green_trips") == 0

    zone_file.write_text(
        "locationid,borough,zone,service_zone\n1,North,Harbour,Boro Zone\n"
    )
    assert run("build", zone_file, "--select", "trip_facts") == 1
    assert run("revenue", 2019, 2020) == 1
    zone_file.write_text(zone_file.read_text() + "3,South,Mill,Boro Zone\n")
    assert run("build", zone_file) == 0
    assert collect_sorted_rows(
        warehouse.table("quarterly_revenue").read(), "service_type"
    ) == [("Green",), ("Yellow",)]
    assert run("recent", "--as-of", "2020-02-01", "--output", tmp_path / "recent") == 0
    assert warehouse.spark.read.parquet(str(tmp_path / "recent")).count() == 2
    assert re.search(
        r"PartitionFilters: \[[^]]*pickup_month",
        get_physical_plan(jobs.recent(warehouse)),
    )

    assert collect_sorted_rows(
        jobs.revenue(warehouse, 2019, 2020), "quarterly_revenue"
    ) == [(12,), (12,)]
    assert collect_sorted_rows(
        jobs.fare_percentiles(warehouse, "2020-01"), "pct90"
    ) == [(10.0,), (10.0,)]
    assert collect_sorted_rows(
        jobs.slow_destinations(warehouse, "2020-01", n=1), "dropoff_zone"
    ) == [("Mill",)]
    for table_name in map(warehouse.qualified, TABLES):
        assert warehouse.spark.catalog.getTable(table_name).description
        assert all(
            field.metadata["comment"]
            for field in warehouse.spark.table(table_name).schema
        )


def test_land_fhv_stores_months_across_multiple_years(run, warehouse, tmp_path):
    for month in "2019-12", "2020-01":
        write_csv(
            tmp_path / f"in/fhv_tripdata_{month}.csv",
            FHV,
            make_trip(FHV, f"{month}-15 08:00:00"),
        )
    assert (
        run(
            "land-fhv",
            tmp_path / "in",
            tmp_path / "lake",
            "2019-12",
            "--last",
            "2020-01",
        )
        == 0
    )
    assert collect_sorted_rows(
        warehouse.table("fhv_trips").read().selectExpr("year(pickup_date)")
    ) == [(2019,), (2020,)]


@pytest.mark.parametrize(
    "command, source, arguments, table",
    [
        ("merge", "fhv_trips", ["fhv", "merged"], "merged"),
        ("upsert", "green_trips", ["green", "current"], "current"),
        ("load-rides", "ride_pages", ["--evolve"], "ride_records__extra_stops"),
        ("store-messages", "trip_messages", [], "rejected_messages"),
        ("route-sessions", "trip_messages", ["--gap", "10 minutes"], "route_sessions"),
        ("running-totals", "trip_messages", [], "zone_running_totals"),
        (
            "drop-redeliveries",
            "trip_messages",
            ["--within-seconds", "60"],
            "first_deliveries",
        ),
    ],
)
def test_job_populates_catalog_table(
    spark, run, warehouse, awkward_dir, command, source, arguments, table
):
    assert run(command, get_table_path(awkward_dir, source), *arguments) == 0
    assert spark.table(warehouse.qualified(table)).count() > 0


def test_backfill_fails_on_missing_file(run, tmp_path, caplog):
    assert run("backfill", tmp_path, "green", "2020-01", "2020-02") == 1
    assert "green_tripdata_2020-01.csv: the file is missing" in caplog.text
