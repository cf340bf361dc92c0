from __future__ import annotations

import pytest

from cabstand import jobs
from cabstand.feeds import YELLOW
from cabstand.maintenance.merging import merge_new_trips, get_monthly_table
from cabstand.maintenance.withdrawal import withdraw_file
from cabstand.storage.files import FileSystem
from cabstand.storage.warehouse import Warehouse
from tests.support import Stop, create_raw_trips_df, make_trip, collect_sorted_rows

# Test trips are identified by vendor ID. Only vendor "1" has a pickup time within its source files' month.
PICKUP_TIME_BY_VENDOR = {
    "1": "2020-01-15 08:00:00",
    "2": "2003-05-01 00:00:00",
    None: None,
}


def create_trips_from_files(spark, **vendor_ids_by_file: list):
    records = [
        (filename, vendor_id)
        for filename, vendor_ids in vendor_ids_by_file.items()
        for vendor_id in vendor_ids
    ]
    return create_raw_trips_df(
        spark,
        YELLOW,
        *(
            make_trip(
                YELLOW,
                PICKUP_TIME_BY_VENDOR[vendor_id],
                filename=filename,
                vendorid=vendor_id,
            )
            for filename, vendor_id in records
        ),
    )


def stored(table) -> list[tuple]:
    return collect_sorted_rows(table.spark.table(table.name), "filename", "vendorid")


def test_removed_keys_are_backfilled_from_first_non_withdrawn_file(spark, warehouse):
    table = get_monthly_table(warehouse, "trips")
    source_df = create_trips_from_files(
        spark, a=["1", "2", None], b=["1"], c=["1", "1", None], d=["1", None]
    )
    merge_new_trips(table, source_df, YELLOW, file_by_file=True)
    for filename in ("b", "unknown"):
        withdraw_file(table, source_df, YELLOW, filename)
    assert stored(table) == [("a", None), ("a", "1"), ("a", "2")]
    for _ in range(2):
        withdraw_file(table, source_df, YELLOW, "a")
        assert stored(table) == [("c", None), ("c", "1"), ("c", "1")]
    withdraw_file(table, source_df, YELLOW, "c")
    assert stored(table) == [("d", None), ("d", "1")]


def test_key_still_present_in_table_is_not_backfilled(spark, warehouse):
    table = get_monthly_table(warehouse, "trips")
    source_df = create_trips_from_files(spark, a=["1"], b=["1"])
    merge_new_trips(table, source_df, YELLOW)
    withdraw_file(table, source_df, YELLOW, "a")
    assert stored(table) == [("b", "1")]


def test_interrupted_withdrawal_completes_on_retry_and_preserves_files_from_other_loads(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark, str(tmp_path / "with space"), f"{warehouse.namespace}_spaced"
    )
    table = get_monthly_table(warehouse, "trips")
    source_path = str(tmp_path / "sources")
    create_trips_from_files(spark, a=["1"], b=["2", None], c=["2"]).write.parquet(
        source_path
    )
    merge_new_trips(table, create_trips_from_files(spark, a=["1"]), YELLOW)
    first_load_files = set(table.read().inputFiles())
    jobs.merge(warehouse, source_path, "yellow", "trips", file_by_file=True)

    def rename_then_crash(*args, original_rename=FileSystem.rename):
        original_rename(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(FileSystem, "rename", rename_then_crash)
        jobs.withdraw(warehouse, source_path, "yellow", "trips", "b")
    jobs.withdraw(warehouse, source_path, "yellow", "trips", "b")
    assert stored(table) == [("a", "1"), ("c", "2")]
    assert first_load_files < set(table.read().inputFiles())
