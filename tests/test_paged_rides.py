"""Tests for the paginated JSON source. All pages, including the error response, are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from cabstand.ingest import evolution, queries, sql
from cabstand.ingest.rides import load_rides, parse_rides
from cabstand.sources.datasets import PAGE_COLUMNS
from cabstand.sources.pages import (
    IncompletePaginationError,
    fetch_pages,
    parse_page_records,
    read_pages,
)
from cabstand.storage.warehouse import Warehouse
from tests.support import assert_matches_sql, create_df, run_sql, collect_sorted_rows

KEY_COLUMNS = ["page_no", "record_no"]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.load_paged_rides, sql.PAGED_RIDES_SQL),
        (queries.ride_field_inventory, sql.RIDE_FIELD_INVENTORY_SQL),
    ],
)
def test_paged_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def write_json_pages(directory, bodies: dict[int, str]) -> str:
    for page_no, body in bodies.items():
        (directory / f"{page_no}.json").write_text(body)
    return f"{directory.as_uri()}/{{page}}.json"


def test_pagination_skips_gaps_and_stops_at_first_empty_page(
    spark, warehouse, tmp_path
):
    bodies = {
        page_no: json.dumps([{"passengerCount": page_no}])
        for page_no in (1, 2, 5, 70, 90)
    }
    rides_df = load_rides(
        warehouse,
        write_json_pages(tmp_path, bodies | {3: '{"error": "busy"}', 80: "[]"}),
        first_page=2,
    )
    assert collect_sorted_rows(rides_df, "page_no", "passenger_count") == [
        (2, 2),
        (5, 5),
        (70, 70),
    ]
    assert collect_sorted_rows(
        spark.table(warehouse.qualified("unreadable_pages"))
    ) == [(3,)]


def test_url_and_archive_return_same_pages_across_large_gap(spark, tmp_path):
    bodies = {1: "[{}]", 200: "[{}]", 201: "[]"}
    create_df(spark, PAGE_COLUMNS, bodies.items()).write.parquet(
        str(tmp_path / "archive")
    )
    for location in write_json_pages(tmp_path, bodies), str(tmp_path / "archive"):
        assert collect_sorted_rows(read_pages(spark, location), "page_no") == [
            (1,),
            (200,),
        ]
        assert collect_sorted_rows(
            read_pages(spark, location, last_page=199), "page_no"
        ) == [(1,)]


def test_missing_final_empty_page_raises_unless_last_page_is_set(spark, tmp_path):
    url = write_json_pages(tmp_path, {1: "[{}]", 3: "[{}]"})
    fetch_options = {"connections": 2, "first_wave": 2, "patience": 2}
    with pytest.raises(IncompletePaginationError, match="from 4 to 6"):
        fetch_pages(spark, url, **fetch_options)
    assert collect_sorted_rows(
        fetch_pages(spark, url, last_page=9, **fetch_options), "page_no"
    ) == [(1,), (3,)]


def test_json_injection_is_rejected_and_duplicate_key_nulls_only_its_field(spark):
    nested_json = '[{"Fare_Amt":2,"Tip_Amt":{"a":1,"a":2},"vendor_name":"7","Passenger_Count":"3"},{"Passenger_Count":3}]'
    pages_df = create_df(
        spark,
        PAGE_COLUMNS,
        [
            (1, '[{"Fare_Amt":1}]],"x":[1'),
            (2, nested_json),
            (3, nested_json[:-1] + ",5]"),
        ],
    )
    rides = collect_sorted_rows(
        parse_rides(pages_df),
        "page_no",
        "fare_amt",
        "tip_amt",
        "vendor_name",
        "passenger_count",
    )
    assert rides == [(2, None, None, None, 3), (2, 2.0, None, "7", None)]


def load(warehouse, page_no: int, *records: dict, **options) -> dict:
    pages_df = create_df(
        warehouse.spark, PAGE_COLUMNS, [(page_no, json.dumps(records))]
    )
    return evolution.load_records(
        warehouse, "rides", parse_page_records(pages_df), KEY_COLUMNS, **options
    )


def test_schema_evolution_adds_columns_for_new_fields_and_type_changes(
    spark, warehouse
):
    timestamp = "2019-03-10 02:30:00"
    initial_columns = load(
        warehouse,
        1,
        {"Seats": 4, "fareAmt": 1.5, "at": timestamp, "note": None},
        {"Fare_Amt": 2},
    )
    key_schema = dict.fromkeys(KEY_COLUMNS, "bigint")
    assert initial_columns["rides"] == key_schema | {
        "seats": "bigint",
        "fare_amt": "double",
        "at": "timestamp_ntz",
    }

    reopened_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_later"
    )
    added_columns = load(
        reopened_warehouse,
        2,
        {
            "Seats": "many",
            "fareAmt": 3,
            "at": "soon",
            "note": "late",
            "car": {"isVan": True},
        },
    )
    assert added_columns["rides"] == {
        "seats__as_string": "string",
        "at__as_string": "string",
        "note": "string",
        "car__is_van": "boolean",
    }
    rides_df = spark.table(reopened_warehouse.qualified("rides"))
    assert collect_sorted_rows(
        rides_df, "fare_amt", "seats", "seats__as_string", "at", "car__is_van"
    ) == [
        (1.5, 4, None, datetime.fromisoformat(timestamp), None),
        (2.0, None, None, None, None),
        (3.0, None, "many", None, True),
    ]


def test_arrays_become_child_tables_and_reload_is_idempotent(warehouse):
    record = {
        "page_no": "mine",
        "extraStops": [{"zoneId": 3, "tags": ["a", "b"]}, {"zoneId": 4}, 5],
        "none": [],
    }
    load(warehouse, 1, record)
    assert not any(load(warehouse, 1, record).values())
    assert collect_sorted_rows(warehouse.table("rides").read()) == [(1, 1, "mine")]
    stops_df = warehouse.table("rides__extra_stops").read()
    assert collect_sorted_rows(stops_df, "item_no_1", "zone_id", "value") == [
        (1, 3, None),
        (2, 4, None),
        (3, None, 5),
    ]
    assert collect_sorted_rows(warehouse.table("rides__extra_stops__tags").read()) == [
        (1, 1, 1, 1, "a"),
        (1, 1, 1, 2, "b"),
    ]


def test_column_names_do_not_collide_for_distinct_fields(warehouse):
    field_names = [
        "fare$",
        "fare%",
        "fareu0024",
        "名前",
        "住所",
        "😀",
        "",
        "_",
        "_place",
        "car__id",
        "car_",
        "n__as_string",
    ]
    record = {name: index for index, name in enumerate(field_names)} | {
        "car": {"id": 12, "_id": 13},
        "n": 14,
    }
    assert load(warehouse, 1, record)["rides"]["fareu0024"] == "bigint"
    assert not load(warehouse, 2, record)["rides"]
    assert [
        sorted(row[2:]) for row in collect_sorted_rows(warehouse.table("rides").read())
    ] == [list(range(15))] * 2


def test_max_fields_is_optional_and_applies_across_runs(warehouse):
    load(warehouse, 1, {"a": 1, "b": 1}, max_fields=2)
    with pytest.raises(ValueError, match="different fields"):
        load(warehouse, 2, {"c": 1}, max_fields=2)
    assert load(warehouse, 2, {"c": 1})["rides"] == {"c": "bigint"}


def test_schema_evolution_preserves_all_source_values(spark, data_dir):
    column_stats = (
        queries.evolve_ride_schema(spark, data_dir)
        .filter("table_name = 'ride_records'")
        .collect()
    )
    _, source_counts = run_sql(
        data_dir,
        f"""SELECT column_name, sum(records) FROM ({sql.RIDE_FIELD_INVENTORY_SQL})
            WHERE json_kind IN ('string', 'number', 'boolean') GROUP BY ALL""",
    )
    for name, expected_count in source_counts:
        assert (
            sum(
                row.filled_values
                for row in column_stats
                if row.column_name.partition("__as_")[0] == name
            )
            == expected_count
        )
