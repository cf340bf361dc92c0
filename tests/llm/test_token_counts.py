from __future__ import annotations

import random

from pyspark.sql.functions import lit

from cabstand.llm.queries import byte_codec
from cabstand.llm.token_counts import EDITS_TYPE, count_tokens, recount
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_incremental_recount_matches_tiktoken_after_random_edits(spark, tiktoken_ids):
    rng = random.Random(0)

    def generate_random_text(max_parts: int) -> str:
        return "".join(
            rng.choices(
                [*"   \n\xa0'sltaé名12!😀", "the", "'re"], k=rng.randrange(max_parts)
            )
        )

    rows, expected = [], []
    for doc_id in range(400):
        text = original = generate_random_text(80)
        edits = []
        for _ in range(8):
            start = rng.randint(0, len(text))
            length = rng.choice([0, 1, 4, 60])
            replacement = generate_random_text(rng.choice([1, 4, 50]))
            text = text[:start] + replacement + text[start + length :]
            edits.append((start, length, replacement))
        rows.append((doc_id, original, edits[: doc_id % 5], edits[doc_id % 5 :]))
        expected.append((doc_id, text, len(tiktoken_ids(text))))
    docs_df = spark.createDataFrame(
        rows, f"doc_id bigint, text string, early {EDITS_TYPE}, edits {EDITS_TYPE}"
    )
    codec = byte_codec()
    counts_df = count_tokens(docs_df, codec, edits="early", leaf_chars=4)
    recounted_df = recount(
        counts_df.join(docs_df.select("doc_id", "edits"), "doc_id"), codec, leaf_chars=4
    )
    assert collect_sorted_rows(recounted_df, "doc_id", "text", "n_tokens") == expected


def test_edit_reencodes_only_nearby_text(spark, tiktoken_ids):
    text = generate_text(1, 20_000)
    docs_df = spark.createDataFrame(
        [(1, text, [(50_000, 3, "new")])],
        f"doc_id bigint, text string, edits {EDITS_TYPE}",
    )
    result = count_tokens(docs_df, byte_codec(), edits="edits").first()
    assert result.n_reencoded < 600
    assert result.n_tokens_before == len(tiktoken_ids(text))
    assert (
        result.n_tokens
        == result.token_sums[1]
        == len(tiktoken_ids(f"{text[:50_000]}new{text[50_003:]}"))
    )


def test_handles_null_and_out_of_range_edits(spark):
    edits = [
        None,
        (None, 1, "x"),
        (-5, 6, None),
        (99, 5, "!"),
        (1, None, "-"),
        (0, -3, ""),
    ]
    rows = [(1, "abc", edits), (2, None, edits), (3, "abc", None)]
    docs_df = spark.createDataFrame(
        rows, f"doc_id bigint, text string, edits {EDITS_TYPE}"
    )
    edited_df = count_tokens(docs_df, byte_codec(), edits="edits")
    assert collect_sorted_rows(edited_df, "doc_id", "text") == [
        (1, "b-c!"),
        (2, "!-"),
        (3, "abc"),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, tiktoken_ids):
    docs_df = create_documents_df(spark, make_edge_case_documents()).withColumn(
        "edits", lit("not edits")
    )
    expected = [
        (doc_id, len(tiktoken_ids(text or "")))
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(
        collect_sorted_rows(count_tokens(docs_df, byte_codec()), "doc_id", "n_tokens"),
        expected,
    )
    assert count_tokens(create_documents_df(spark, []), byte_codec()).count() == 0
