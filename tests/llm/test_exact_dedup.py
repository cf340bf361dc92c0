from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import length

from cabstand.llm import queries
from cabstand.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    without_blanks,
)
from cabstand.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows


def find_duplicate_groups_with_duckdb(table) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", table)
        return conn.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()


def test_query_matches_sql(spark, sample_dir):
    table = spark.read.parquet(f"{sample_dir}/documents.parquet").toArrow()
    assert_same_rows(
        collect_sorted_rows(queries.exact_dedup(spark, sample_dir)),
        find_duplicate_groups_with_duckdb(table),
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = create_documents_df(
        spark, [(4, "a b"), (1, "ab"), (3, "a\nb"), (2, "a b"), (5, "AB")]
    )
    groups_df = find_exact_duplicates(docs, without_blanks, length)
    assert collect_sorted_rows(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 3, 3, False),
        (2, 2, 1, True),
        (3, 3, 3, True),
        (4, 3, 3, False),
        (5, 5, 1, True),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = create_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            *((doc_id, f"text {doc_id % 40}") for doc_id in range(100)),
        ],
    )
    groups_df = find_exact_duplicates(docs, without_blanks, length, hash_bits=4)
    assert_same_rows(
        collect_sorted_rows(groups_df),
        find_duplicate_groups_with_duckdb(docs.toArrow()),
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_documents_df(spark, make_edge_case_documents())
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_sorted_rows(deduped_df)) <= set(collect_sorted_rows(docs))
    assert [doc_id for doc_id, in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        -5,
        902,
        903,
        904,
        904,
        905,
        906,
        907,
        2**62,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0
