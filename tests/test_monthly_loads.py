"""Tests for the monthly CSV loaders. The malformed lines are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date
from pathlib import Path

import pytest

from cabstand.feeds import FHV, GREEN, YELLOW, YELLOW_PARQUET
from cabstand.ingest import lake, loaded, monthly, queries, sql
from cabstand.sources.monthly_files import Month, find_files, month_range
from cabstand.storage.files import FileSystem
from cabstand.storage.warehouse import Warehouse
from tests.support import (
    Stop,
    format_csv_line,
    create_df,
    stop,
    make_trip,
    collect_sorted_rows,
    write_csv,
)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source files"


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "data lake")


def write_yellow_csv(directory: Path, month: str, *lines, gzipped: bool = False) -> str:
    return write_csv(
        directory / f"yellow_tripdata_{month}.csv{'.gz' * gzipped}", YELLOW, *lines
    )


def collect_vendors_by_month(table) -> list[tuple]:
    return collect_sorted_rows(
        table.read().selectExpr("substring(filename, -11, 7)", "vendorid")
    )


def make_vendor_trip(vendor: str, **fields) -> dict:
    return make_trip(YELLOW, vendorid=vendor, **fields)


def test_month_range_is_inclusive_and_validates_bounds():
    assert list(map(str, month_range("2019-11", "2020-01"))) == [
        "2019-11",
        "2019-12",
        "2020-01",
    ]
    assert Month(2020, 2).days == (date(2020, 2, 1), date(2020, 2, 29))
    for first, last in (("2020-13", None), ("2020-1", None), ("2020-02", "2020-01")):
        with pytest.raises(ValueError):
            month_range(first, last)


def test_find_files_rejects_multiple_files_for_same_month(spark, source):
    write_yellow_csv(source, "2020-01")
    write_yellow_csv(source, "2020-01", gzipped=True)
    with pytest.raises(ValueError, match="more than one"):
        find_files(spark, str(source), "yellow")


def test_load_month_keeps_duplicates_within_file_and_is_idempotent(warehouse, source):
    write_yellow_csv(
        source, "2020-01", make_vendor_trip("1"), make_vendor_trip("1"), gzipped=True
    )
    for _ in range(2):
        monthly.load_month(warehouse, str(source), "yellow", 2020, 1)
    row_id = hashlib.md5(b"12020-01-15 08:00:00132.510").hexdigest()
    stored_df = loaded.read_strict_records(warehouse, YELLOW)
    expected = (row_id, "yellow_tripdata_2020-01.csv", 10)
    assert collect_sorted_rows(
        stored_df, "unique_row_id", "filename", "fare_amount"
    ) == [expected, expected]


@pytest.mark.parametrize(
    "fault",
    [
        "",
        "1,2",
        format_csv_line(YELLOW, make_vendor_trip("2")) + ",",
        make_vendor_trip("2", fare_amount="ten"),
    ],
)
def test_malformed_line_fails_load_and_leaves_table_unchanged(warehouse, source, fault):
    write_yellow_csv(source, "2020-01", make_vendor_trip("1"), fault)
    with pytest.raises(monthly.LoadFailedError, match="1 of 2 lines"):
        monthly.load_month(warehouse, str(source), "yellow", 2020, 1)
    assert monthly.STRICT_RULES.table(warehouse, YELLOW).read().count() == 0


def test_backfill_matches_incremental_loads_and_stops_at_missing_file(
    spark, warehouse, source
):
    write_yellow_csv(source, "2019-12", make_vendor_trip("out of range"))
    write_yellow_csv(
        source,
        "2020-01",
        make_vendor_trip("1"),
        make_vendor_trip("stray", pickup="2008-12-31 23:00:00"),
    )
    write_yellow_csv(
        source,
        "2020-02",
        make_vendor_trip("1", fare_amount="10"),
        make_vendor_trip("1", fare_amount="11"),
        make_vendor_trip("2"),
        make_vendor_trip("2"),
    )
    write_yellow_csv(source, "2020-04", make_vendor_trip("after the gap"))
    results = monthly.backfill(warehouse, str(source), "yellow", "2020-01", "2020-04")
    assert collect_sorted_rows(
        loaded.build_load_summary(warehouse, results, monthly.STRICT_RULES)
    ) == [
        ("yellow", "2020-01", "loaded", 2, 2, 24),
        ("yellow", "2020-02", "loaded", 4, 3, 36),
        ("yellow", "2020-03", "failed", 0, 0, 0),
        ("yellow", "2020-04", "skipped", 1, 0, 0),
    ]
    incremental_warehouse = Warehouse.scratch(spark)
    for month in (1, 2):
        monthly.load_month(incremental_warehouse, str(source), "yellow", 2020, month)
    expected = [
        ("2020-01", "1"),
        ("2020-01", "stray"),
        ("2020-02", "1"),
        ("2020-02", "2"),
        ("2020-02", "2"),
    ]
    assert (
        collect_vendors_by_month(monthly.STRICT_RULES.table(warehouse, YELLOW))
        == expected
    )
    assert (
        collect_vendors_by_month(
            monthly.STRICT_RULES.table(incremental_warehouse, YELLOW)
        )
        == expected
    )


def test_interrupted_backfill_recovers_on_rerun(warehouse, source, monkeypatch):
    write_yellow_csv(source, "2020-01", make_vendor_trip("1"), make_vendor_trip("1"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(FileSystem, "move_into", stop)
        monthly.backfill(warehouse, str(source), "yellow", "2020-01", "2020-01")
    monthly.backfill(warehouse, str(source), "yellow", "2020-01", "2020-01")
    assert (
        collect_vendors_by_month(monthly.STRICT_RULES.table(warehouse, YELLOW))
        == [("2020-01", "1")] * 2
    )


def test_load_deduplicates_by_fingerprint_across_partitions(warehouse, source):
    timestamp = "2020-01-15 08:00:00"
    write_yellow_csv(
        source,
        "2020-01",
        make_vendor_trip("1", pickup=timestamp),
        make_vendor_trip("2", pickup=None, dropoff=timestamp),
    )
    write_yellow_csv(
        source, "2020-02", make_vendor_trip("1", pickup=None, dropoff=timestamp)
    )
    write_yellow_csv(source, "2020-03", make_vendor_trip("2", pickup=timestamp))
    for month in (1, 2, 3):
        monthly.load_month(warehouse, str(source), "yellow", 2020, month)
    assert collect_vendors_by_month(monthly.STRICT_RULES.table(warehouse, YELLOW)) == [
        ("2020-01", "1"),
        ("2020-01", "2"),
    ]


def test_tolerant_load_ignores_extra_fields_and_corrections_and_skips_malformed_files(
    spark, warehouse, source, landing
):
    write_yellow_csv(
        source,
        "2020-01",
        format_csv_line(YELLOW, make_vendor_trip("1")) + ',"more, fields"',
        gzipped=True,
    )
    write_yellow_csv(source, "2020-02", make_vendor_trip("2"), "cut off")
    write_yellow_csv(
        source,
        "2020-03",
        make_vendor_trip("1", fare_amount="99"),
        make_vendor_trip("2"),
    )
    for _ in range(2):
        results = monthly.land_and_load(warehouse, str(source), landing, "yellow")
    assert [result.status for result in results] == ["loaded", "failed", "loaded"]

    table = monthly.TOLERANT_RULES.table(warehouse, YELLOW)
    assert collect_vendors_by_month(table) == [("2020-01", "1"), ("2020-03", "2")]
    assert {
        len(row_id) for (row_id,) in collect_sorted_rows(table.read(), "unique_row_id")
    } == {16}
    columns = spark.catalog.listColumns(table.name)
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == ["pickup_date"]


def test_read_warehouse_trips_unions_both_services(warehouse, source, landing):
    write_yellow_csv(source, "2020-01", make_vendor_trip("1"))
    for service in ("green", "yellow"):
        monthly.land_and_load(warehouse, str(source), landing, service)
    row_id = hashlib.md5(b"12020-01-15 08:00:0013").hexdigest()
    assert collect_sorted_rows(
        loaded.read_warehouse_trips(warehouse), "service", "unique_row_id"
    ) == [("yellow", row_id)]


def test_landed_part_files_are_plain_csv_with_header(spark, source, landing):
    data_lines = ["", *map(str, range(400))]
    write_yellow_csv(source, "2020-01", *data_lines)
    lake.land_csv_months(spark, str(source), landing, YELLOW, None, split_bytes=500)
    parts = [part.read_text().splitlines() for part in Path(landing).glob("*/part-*")]
    assert len(parts) > 1 and {part[0] for part in parts} == {",".join(YELLOW.fields)}
    assert sorted(line for part in parts for line in part[1:]) == sorted(data_lines)


def test_read_months_quarantines_malformed_lines(spark, source, tmp_path):
    write_yellow_csv(
        source,
        "2020-01",
        make_vendor_trip("1"),
        "",
        format_csv_line(YELLOW, make_vendor_trip("2")) + ",x",
        make_vendor_trip("3", passenger_count="two"),
    )
    write_yellow_csv(source, "2020-03", make_vendor_trip("out of range"))
    write_csv(
        source / "green_tripdata_2020-02.csv.gz", GREEN, make_trip(GREEN, trip_type="2")
    )
    valid_df = monthly.read_months(
        spark, str(source), "2019-12", "2020-02", str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(valid_df, "service", "vendorid", "trip_type") == [
        ("green", "1", "2"),
        ("yellow", "1", None),
        ("yellow", "2", None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "line_no", "problem", "bad_field") == [
        (3, "too_few_fields", None),
        (5, "bad_value", 4),
    ]


def test_reprocessing_fixed_file_clears_only_its_quarantined_lines(
    spark, source, tmp_path
):
    def read_and_collect_quarantine(last_month: str) -> list[tuple]:
        monthly.read_months(
            spark, str(source), "2020-01", last_month, str(tmp_path / "quarantine")
        )
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "quarantine")), "line_text"
        )

    write_yellow_csv(source, "2020-01", make_vendor_trip("1"), "cut")
    write_yellow_csv(source, "2020-02", "off")
    assert read_and_collect_quarantine("2020-02") == [("cut",), ("off",)]
    write_yellow_csv(source, "2020-01", make_vendor_trip("1"), make_vendor_trip("2"))
    assert read_and_collect_quarantine("2020-01") == [("off",)]


def test_fhv_year_is_stored_and_relanding_overwrites_month(
    spark, warehouse, source, landing
):
    def write_and_land(month: str, *lines) -> None:
        write_csv(source / f"fhv_tripdata_{month}.csv.gz", FHV, *lines)
        lake.land_csv_months(spark, str(source), landing, FHV, month_range(month))

    write_and_land(
        "2019-01", 'A,2019-02-30 10:00:00,, 7 ,,,"x, ""y"""', "", "B,,", "C,,,,,,,"
    )
    write_and_land("2019-02", "replaced,,,,,,")
    write_and_land("2019-02", "D,2088-01-01 00:00:00,,,,,")
    write_and_land("2020-01", "another year,,,,,,")
    for _ in range(2):
        stored_df, rejected_count = lake.store_fhv_trips(warehouse, landing, 2019)
    assert collect_sorted_rows(
        stored_df,
        "dispatching_base_num",
        "pulocationid",
        "affiliated_base_number",
        "pickup_date",
    ) == [
        ("A", " 7 ", 'x, "y"', None),
        ("D", None, None, date(2088, 1, 1)),
    ]
    assert rejected_count == 3
    assert (
        spark.table(warehouse.qualified("fhv_landed"))
        .filter("year(pickup_datetime) = 2088")
        .count()
        == 1
    )


def test_parquet_months_are_selected_by_filename_and_schemas_are_merged(
    spark, warehouse, source, landing
):
    schemas_by_month = {
        "2024-01": {"vendorid": "bigint"},
        "2024-02": {"vendorid": "bigint", "new_fee": "double"},
    }
    for month, columns in (
        schemas_by_month | {"2024-07": schemas_by_month["2024-01"]}
    ).items():
        create_df(spark, columns, [(1, 0.75)] * 2).write.parquet(
            str(source / f"yellow_tripdata_{month}.parquet")
        )
    for selected_months in (month_range("2024-01", "2024-06"), month_range("2024-02")):
        lake.land_parquet_months(
            spark, str(source), landing, YELLOW_PARQUET, selected_months
        )
        stored_df = lake.store_yellow_parquet(warehouse, landing)
    landed_df = spark.table(warehouse.qualified("yellow_parquet_landed"))
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(landed_df)
        == [(1, None), (1, None), (1, 0.75), (1, 0.75)]
    )
