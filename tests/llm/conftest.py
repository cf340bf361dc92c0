from __future__ import annotations

import base64

import pytest
import tiktoken

from cabstand.llm import joins
from cabstand.llm.bpe import SPLIT_PATTERN
from cabstand.llm.vocabulary import get_tokenizer_path
from cabstand.session import tuned


@pytest.fixture(autouse=True)
def few_tasks(spark):
    with tuned(
        spark,
        {"spark.sql.shuffle.partitions": 2, "spark.sql.leafNodeDefaultParallelism": 2},
    ):
        yield


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans: disable broadcast joins and treat any key with three or more rows as skewed."""
    monkeypatch.setattr(joins, "SMALL_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_ROWS", 2)
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def tiktoken_ids():
    with open(get_tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
