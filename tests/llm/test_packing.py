from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cabstand.llm import queries
from cabstand.llm.bin_completion import best_fit_decreasing, complete_bins
from cabstand.llm.packing import build_sequences, pack_documents
from cabstand.llm.vocabulary import get_tokenizer_path
from cabstand.llm.word_tokenizer import WordTokenizer
from tests.llm.corpora import (
    Document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def compute_min_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by dynamic programming, tracking (bin count, last bin's load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def assert_valid_packing(packed_df, rows: list[Document], capacity: int) -> Counter:
    """Assert that pieces match the reference tokenizer and fit without gaps, and return each sequence's length."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected_pieces = []
    sequence_lengths = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            expected_pieces.append(
                (doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids.tobytes()))
            )
    actual = collect_sorted_rows(
        packed_df,
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    )
    assert_same_rows([row[2:] for row in actual], expected_pieces)
    for sequence_id, offset, *_, length, _ in actual:
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return sequence_lengths


def test_exhaustive_search_is_optimal_and_sometimes_beats_best_fit():
    rng, num_improved = random.Random(0), 0
    for case in range(300):
        sizes = [
            rng.randint(*((4, 10), (1, 20), (3, 12))[case % 3])
            for _ in range(rng.randint(1, 10))
        ]
        bins = complete_bins(sizes, 20, steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 20
        assert len(bins) == compute_min_bin_count(sizes, 20)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 20))
    assert num_improved


def test_bounded_search_improves_large_group_and_falls_back_to_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(300, 1_000) for _ in range(3_000)]
    best_fit_bins = best_fit_decreasing(sizes, 2_048)
    bins = complete_bins(sizes, 2_048, steps=100 * len(sizes))
    assert sorted(chain(*bins)) == sorted(sizes) and len(bins) < len(best_fit_bins)
    assert complete_bins(sizes, 2_048, steps=10) == best_fit_bins


def test_packs_edge_case_rows_in_multiple_groups_and_builds_sequences(spark):
    rows = [*make_edge_case_documents(), (1, "a " * 63), (2, "a " * 64)]
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        queries.word_tokenizer(),
        64,
        with_ids=True,
        group_pieces=300,
    )
    sequence_lengths = assert_valid_packing(packed_df, rows, 64)
    sequences = dict(
        collect_sorted_rows(build_sequences(packed_df), "sequence_id", "ids")
    )
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == sequence_lengths
    for sequence_id, offset, length, checksum in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )


def test_packing_is_independent_of_input_order_and_partitioning(spark):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(150)),
        *[(7, "a repeated row")] * 60,
    ]
    input_dfs = create_documents_df(spark, rows).coalesce(1), create_documents_df(
        spark, rows[::-1]
    ).repartition(3)
    first, second = (
        collect_sorted_rows(
            pack_documents(docs_df, queries.word_tokenizer(), 64, group_pieces=25)
        )
        for docs_df in input_dfs
    )
    assert first == second


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(create_documents_df(spark, []), queries.word_tokenizer()).count()
        == 0
    )


def test_token_ids_match_reference_tokenizer_on_edge_case_strings():
    rng = random.Random(0)
    parts = [
        *"  \n\x0b\x1c\x85\xa0\u2000\u0301\u0344'sltaAİΣé名1²..,!😀\0",
        "the",
        "'re",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5_000)]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = [
        np.array(
            reference_tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()
        for text in texts
    ]
    assert queries.word_tokenizer().encode(pa.array(texts)) == expected


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(get_tokenizer_path("byte_bpe_50k.json"))


def test_query_is_within_one_sequence_of_lower_bound(spark, tiny_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
    )
    sequence_lengths = assert_valid_packing(
        queries.best_fit_packing(spark, tiny_dir), rows, 2_048
    )
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2_048) + 1
