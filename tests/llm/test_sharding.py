from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cabstand.llm import queries
from cabstand.llm.sharding import assign_shards, feistel_permute, write_shards
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support import collect_sorted_rows


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple]:
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("total", [1, 2, 5, 16, 17, 1_025])
def test_feistel_permute_is_bijective(spark, total):
    permuted_df = spark.range(total).select(feistel_permute(col("id"), total, seed=3))
    assert collect_sorted_rows(permuted_df) == list(zip(range(total)))


def test_feistel_permute_stays_in_range_beyond_32_bits(spark):
    total = 10**12 + 1
    permuted = collect_sorted_rows(
        spark.range(total - 500, total).select(
            feistel_permute(col("id"), total, seed=0)
        )
    )
    assert (
        len(set(permuted)) == 500
        and 0 <= permuted[0][0] < total // 10
        and total // 2 < permuted[-1][0] < total
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    ids_df = spark.range(600).toDF("doc_id")
    assignments = collect_sorted_rows(assign_shards(ids_df, 7))
    assert (
        assignments
        == collect_sorted_rows(assign_shards(ids_df.repartition(5), 7))
        != collect_sorted_rows(assign_shards(ids_df, 7, seed=1))
    )
    assert sorted(row[1:] for row in assignments) == expected_shard_positions(600, 7)
    num_ascents = sum(
        row[2] < next_row[2] for row, next_row in zip(assignments, assignments[1:])
    )
    assert 240 < num_ascents < 360


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    sharded_df = assign_shards(docs_df.withColumn("Slot", lit("replaced")), 4)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        docs_df.count(), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == [0, 1, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 3).count() == 0


def test_query_fills_24_shards_evenly(spark, sample_dir):
    sharded_df = queries.feistel_shards(spark, sample_dir)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        docs_df.count(), 24
    )
    expected_df = docs_df.selectExpr("doc_id", "octet_length(text) + 8", "crc32(text)")
    assert collect_sorted_rows(
        sharded_df, "doc_id", "size", "text_crc32"
    ) == collect_sorted_rows(expected_df)
