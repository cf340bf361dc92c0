from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from cabstand.llm import queries
from cabstand.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows


def encode_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_encoding_matches_tiktoken_on_edge_case_strings(tiktoken_ids):
    rng = random.Random(0)
    fragments = [*"  \n\t\x1c\x85\xa0  　'sltaé名€1²!-😀\0", "the", "'re", "ing"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    codec = queries.byte_codec()
    expected = [encode_token_ids(tiktoken_ids(text)) for text in texts]
    assert codec.encode(pa.array(texts)) == expected
    assert codec.encode(pa.array(texts)[5:]) == expected[5:]


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)}
    )
    tokens = [bytes([code]) for code in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "shuffled", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("aaabbb ", k=rng.randrange(40))) for _ in range(500)]
    assert BytePairCodec(ranks).encode(pa.array(texts)) == [
        encode_token_ids(reference.encode_ordinary(text)) for text in texts
    ]


def test_decode_raises_on_unknown_token_id():
    with pytest.raises(IndexError):
        queries.byte_codec().decode(pa.array([encode_token_ids([50_256])]))


def test_edge_case_documents_round_trip(spark, tiktoken_ids):
    codec = queries.byte_codec()
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    encoded_df = encode_texts(
        create_documents_df(spark, make_edge_case_documents()), codec
    )
    assert_same_rows(
        collect_sorted_rows(encoded_df, "doc_id", "ids"),
        [(doc_id, encode_token_ids(tiktoken_ids(text))) for doc_id, text in rows],
    )
    assert_same_rows(
        collect_sorted_rows(decode_ids(encoded_df, codec)),
        [(doc_id, text.encode()) for doc_id, text in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, rows):
    encoded_df = encode_texts(
        create_documents_df(spark, rows), queries.byte_codec(), and_decode=True
    )
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, 0, b"", b"") for doc_id, _ in rows
    ]


def test_query_matches_tiktoken(spark, tiny_dir, tiktoken_ids):
    expected = []
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = tiktoken_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (encode_token_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, tiny_dir)) == expected
