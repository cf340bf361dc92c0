from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from cabstand.storage.files import FileSystem
from cabstand.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from cabstand.storage.warehouse import Warehouse
from tests.support import Stop, create_df, stop, collect_sorted_rows

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


def create_monthly_df(spark, *rows):
    df = create_df(
        spark,
        {"n": "bigint", "month": "string"},
        [(n, month and str(month)) for n, month in rows],
    )
    return df.withColumn("month", col("month").cast("date"))


def inject_crash_before_rename(patch, target_suffix: str) -> None:
    original_rename = FileSystem.rename

    def rename_or_crash(fs, source, target):
        if target.endswith(target_suffix):
            raise Stop
        original_rename(fs, source, target)

    patch.setattr(FileSystem, "rename", rename_or_crash)


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("numbers", partition_by="month")
    table.create(create_monthly_df(spark).schema, "Numbers; it's a test")
    return table


def test_new_table_is_empty_and_appends_are_visible_in_catalog(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.append(create_monthly_df(spark, (1, JANUARY)))
    table.append(create_monthly_df(spark))
    table.append(create_monthly_df(spark, (2, JANUARY), (3, None)))
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == [(1, JANUARY), (2, JANUARY), (3, None)]
    )


def test_append_with_same_idempotency_key_is_applied_once(spark, table):
    for idempotency_key in ("first", "second", "first"):
        table.append(create_monthly_df(spark, (1, JANUARY)), once=idempotency_key)
    assert table.read().count() == 2


def test_append_failing_during_staging_commits_no_rows(spark, table):
    failing_df = (
        create_monthly_df(spark, (1, JANUARY), (2, FEBRUARY))
        .repartition(2)
        .filter("assert_true(n = 1) IS NULL")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert collect_sorted_rows(table.read()) == []


def test_append_interrupted_between_renames_is_committed_exactly_once(
    spark, table, monkeypatch
):
    table.append(create_monthly_df(spark, (0, JANUARY)))
    batch_df = create_monthly_df(spark, (1, JANUARY), (1, JANUARY), (2, FEBRUARY))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_crash_before_rename(patch, str(FEBRUARY))
        table.append(batch_df, once="batch")
    table.append(batch_df, once="batch")
    assert collect_sorted_rows(spark.table(table.name)) == [
        (0, JANUARY),
        (1, JANUARY),
        (1, JANUARY),
        (2, FEBRUARY),
    ]


def test_rewrite_can_read_target_table_and_preserves_other_partitions(spark, table):
    table.append(create_monthly_df(spark, (1, JANUARY), (2, FEBRUARY), (3, None)))
    february_files = collect_sorted_rows(
        table.read_partitions([FEBRUARY]), "_metadata.file_path"
    )
    table.rewrite(table.read_partitions([JANUARY, None]).withColumn("n", col("n") * 10))
    assert collect_sorted_rows(table.read()) == [
        (2, FEBRUARY),
        (10, JANUARY),
        (30, None),
    ]
    assert (
        collect_sorted_rows(table.read_partitions([FEBRUARY]), "_metadata.file_path")
        == february_files
    )


def test_rewrite_interrupted_after_clearing_partition_loses_no_rows(
    spark, table, monkeypatch
):
    table.append(create_monthly_df(spark, (1, JANUARY), (2, FEBRUARY)))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_crash_before_rename(patch, f"{table.path}/month={JANUARY}")
        table.rewrite(table.read())
    assert collect_sorted_rows(table.read()) == [(1, JANUARY), (2, FEBRUARY)]

    table.append(create_monthly_df(spark, (3, JANUARY)))
    assert table.read().count() == 3


def test_failed_replace_preserves_existing_table(spark, table):
    table.append(create_monthly_df(spark, (1, JANUARY)))
    with pytest.raises(PySparkException):
        table.replace(
            create_monthly_df(spark, (1, JANUARY), (2, FEBRUARY))
            .repartition(2)
            .filter("assert_true(n = 1) IS NULL")
        )
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == [(1, JANUARY)]
    )


def test_interrupted_replace_is_completed_by_next_run(
    spark, warehouse, table, monkeypatch
):
    table.append(create_monthly_df(spark, (1, JANUARY)))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_crash_before_rename(patch, table.path)
        table.replace(
            table.read().selectExpr(
                "string(n) AS text", "add_months(month, 1) AS month"
            )
        )
    assert (
        collect_sorted_rows(warehouse.table("numbers", "month").read())
        == collect_sorted_rows(spark.table(table.name))
        == [("1", FEBRUARY)]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{table.state_folder}/replaced/*/*")
    ) == [(1,)]


def test_append_and_rewrite_each_write_once_without_partition_discovery(
    spark, table, monkeypatch
):
    rows = [(n, date(2000 + n, 1, 1)) for n in range(12)]
    table.append(create_monthly_df(spark, *rows[:8]))
    write_calls = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: write_calls.append(original_write(*args, **kwargs)),
    )
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", stop)
    table.append(create_monthly_df(spark, *rows))
    table.rewrite(create_monthly_df(spark, *rows[2:]))
    assert len(write_calls) == 2
    assert collect_sorted_rows(spark.table(table.name)) == sorted(rows + rows[:2])


def test_partition_values_support_special_characters(spark, warehouse):
    rows = [(1, "it's a/b=c\\%41"), (2, None)]
    table = warehouse.table("named", partition_by="name")
    assert (
        collect_sorted_rows(
            table.replace(create_df(spark, {"n": "bigint", "name": "string"}, rows))
        )
        == rows
    )
    assert collect_sorted_rows(spark.table(table.name)) == rows


def test_overwrite_partitions_clears_listed_partitions_without_new_rows(spark, table):
    table.append(create_monthly_df(spark, (1, JANUARY), (2, FEBRUARY), (3, None)))
    table.overwrite_partitions(create_monthly_df(spark, (4, JANUARY)), [JANUARY, None])
    assert collect_sorted_rows(spark.table(table.name)) == [(2, FEBRUARY), (4, JANUARY)]


def test_replace_drops_old_partitions_and_columns(spark, table):
    table.append(create_monthly_df(spark, (1, JANUARY)))
    stored_df = table.replace(
        create_monthly_df(spark, (2, FEBRUARY)).selectExpr("string(n) AS text", "month")
    )
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(spark.table(table.name))
        == [("2", FEBRUARY)]
    )


def test_table_missing_from_catalog_reads_existing_files(spark, warehouse, table):
    table.append(create_monthly_df(spark, (1, JANUARY)))
    reopened_table = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_again"
    ).table("numbers", partition_by="month")
    assert collect_sorted_rows(reopened_table.read()) == [(1, JANUARY)]
    reopened_table.create(reopened_table.read().schema)
    assert collect_sorted_rows(spark.table(reopened_table.name)) == [(1, JANUARY)]


def test_table_missing_from_catalog_replaces_existing_files(spark, warehouse, table):
    table.append(create_monthly_df(spark, (1, JANUARY)))
    reopened_table = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_again"
    ).partitioned_table("numbers")
    assert collect_sorted_rows(
        reopened_table.replace(create_monthly_df(spark, (2, FEBRUARY)))
    ) == [(2, FEBRUARY)]
    with pytest.raises(ValueError, match="not a partitioned table"):
        warehouse.partitioned_table("letters")


def test_external_table_does_not_replace_managed_table(spark, warehouse, tmp_path):
    spark.range(3).write.saveAsTable(warehouse.qualified("owned"))
    with pytest.raises(ValueError, match="owns its data"):
        warehouse.external_table("owned", str(tmp_path))
    assert collect_sorted_rows(warehouse.describe()) == [
        ("owned", "id", 1, "bigint", 3)
    ]


def test_discard_only_deletes_owned_folders(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    owned_folder = fs.new_folder(str(tmp_path), "work")
    with pytest.raises(ValueError):
        fs.discard(str(tmp_path))
    fs.discard(owned_folder)
    assert tmp_path.exists() and not Path(owned_folder).exists()


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "work").startswith(get_checkpoint_dir(spark))


def test_scratch_scope_cleans_up_only_folders_created_inside_it(spark):
    outer_folder = create_scratch_folder(spark, "before")
    with pytest.raises(Stop), scratch_scope():
        scoped_folder = create_scratch_folder(spark, "within")
        raise Stop
    fs = FileSystem(spark, outer_folder)
    assert [
        fs.exists(folder)
        for folder in (
            outer_folder,
            scoped_folder,
            create_scratch_folder(spark, "after"),
        )
    ] == [True, False, True]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
