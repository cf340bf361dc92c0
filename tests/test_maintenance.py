from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cabstand.feeds import YELLOW, YELLOW_PARQUET
from cabstand.maintenance import layout, queries, sql
from cabstand.maintenance.merging import (
    merge_new_trips,
    get_monthly_table,
    upsert_corrections,
    with_pickup_month,
)
from cabstand.operators.periods import filter_date_range
from cabstand.sources.datasets import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    create_raw_trips_df,
    run_sql,
    make_trip,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.write_clustered_trips, sql.CLUSTERED_TRIPS_SUMMARY_SQL),
        (queries.conform_yellow_history, sql.YELLOW_HISTORY_SQL),
        (queries.describe_tables, sql.TABLE_DESCRIPTIONS_SQL),
    ],
)
def test_job_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_clustered_files_are_sorted_and_date_filter_prunes_partitions(
    spark, warehouse, awkward_dir
):
    table = warehouse.table("clustered", partition_by="pickup_date")
    trips_df = read_table(spark, awkward_dir, "yellow_parquet_trips")
    for _ in range(2):
        stored_df = layout.write_clustered(table, trips_df, YELLOW_PARQUET.pickup)
    assert stored_df.count() == trips_df.count()
    for path in stored_df.inputFiles():
        vendors = (
            pq.ParquetFile(path.removeprefix("file://"))
            .read(["vendorid"])[0]
            .to_pylist()
        )
        assert vendors == sorted(
            vendors, key=lambda vendor: (vendor is not None, vendor)
        )
    one_day_df = filter_date_range(
        stored_df, YELLOW_PARQUET.pickup, date(2024, 10, 15), date(2024, 10, 15)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*pickup_date", get_physical_plan(one_day_df)
    )


def test_repartition_writes_four_balanced_files_per_month(spark, data_dir):
    month_stats = collect_sorted_rows(queries.repartition_months(spark, data_dir))
    _, expected = run_sql(
        data_dir,
        """SELECT filename, count(*), min(tpep_pickup_datetime), max(tpep_pickup_datetime), 4
           FROM yellow_parquet_trips GROUP BY filename""",
    )
    assert_same_rows([row[:5] for row in month_stats], expected)
    assert all(
        max_file_rows <= 0.3 * row_count + 25
        for _, row_count, *_, max_file_rows in month_stats
    )


def test_duplicate_rows_are_distributed_evenly_across_files(spark, warehouse):
    duplicates_df = warehouse.table("copies").replace(
        spark.range(4000).selectExpr("1 AS fare", "'a' AS filename")
    )
    stored_df = layout.write_balanced_files(
        warehouse.table("even", partition_by="filename"), duplicates_df, 4
    )
    assert all(
        900 < row_count < 1100
        for (row_count,) in collect_sorted_rows(
            layout.count_rows_per_file(stored_df, "filename"), "file_rows"
        )
    )


def test_compaction_merges_only_fragmented_partitions(spark, warehouse):
    table = get_monthly_table(warehouse, "trips")
    late_trips = [
        make_trip(YELLOW, "2020-01-15 08:00:00"),
        make_trip(YELLOW, "2020-01-16 08:00:00"),
        make_trip(YELLOW, None),
    ]
    table.replace(
        with_pickup_month(
            create_raw_trips_df(
                spark, YELLOW, make_trip(YELLOW, "2020-02-01 00:00:00")
            ),
            YELLOW.pickup,
        )
    )
    for _ in range(3):
        table.append(
            with_pickup_month(
                create_raw_trips_df(spark, YELLOW, *late_trips), YELLOW.pickup
            )
        )
    rows_before = collect_sorted_rows(table.read())
    february_files = collect_sorted_rows(
        table.read_partitions([date(2020, 2, 1)]), "_metadata.file_path"
    )

    report = collect_sorted_rows(
        layout.compact_trips(table, target_rows=4).drop("pickup_month")
    )
    assert report[:2] == [(1, 12, 1, 1), (3, 36, 3, 1)]
    assert report[2] in [(6, 72, 3, 1), (6, 72, 3, 2)]
    assert collect_sorted_rows(table.read()) == rows_before
    assert (
        collect_sorted_rows(
            table.read_partitions([date(2020, 2, 1)]), "_metadata.file_path"
        )
        == february_files
    )


def test_merge_compares_raw_field_values_and_is_idempotent(spark, warehouse):
    table = get_monthly_table(warehouse, "trips")
    existing_trips = [
        make_trip(YELLOW, pulocationid="1", dolocationid="23"),
        make_trip(YELLOW, None, vendorid=None),
    ]
    new_trips = [
        make_trip(YELLOW, pulocationid="12", dolocationid="3"),
        make_trip(YELLOW, None, vendorid=""),
    ]
    batch = [
        record | {"filename": filename}
        for record in existing_trips + new_trips
        for filename in ("b", "c")
    ]
    for rows in (existing_trips, batch, batch):
        merge_new_trips(table, create_raw_trips_df(spark, YELLOW, *rows), YELLOW)
    assert collect_sorted_rows(table.read().groupBy("filename").count()) == [
        ("b", 2),
        ("c", 2),
        (existing_trips[0]["filename"], 2),
    ]


@pytest.mark.parametrize("order", ["aba", "bab"])
def test_upsert_keeps_record_from_latest_file_regardless_of_load_order(
    spark, warehouse, order
):
    batches = {
        "a": [
            make_trip(YELLOW, filename="a", total_amount="99"),
            make_trip(YELLOW, None, filename="a"),
        ],
        "b": [
            make_trip(YELLOW, filename="b", total_amount=total)
            for total in ("-5", None, "7")
        ],
    }
    table = get_monthly_table(warehouse, "trips")
    for filename in order:
        upsert_corrections(
            table, create_raw_trips_df(spark, YELLOW, *batches[filename]), YELLOW
        )
    current_rows = collect_sorted_rows(
        table.read(), "total_amount", "filename", "first_file"
    )
    assert current_rows == [(Decimal(7), "b", "a"), (Decimal(12), "a", "a")]
