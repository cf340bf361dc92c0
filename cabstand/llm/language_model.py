"""Training and scoring for an n-gram language model backed by a log-frequency Bloom filter.

Tokens are the words from ``words.WordBatch`` plus one end token per text. Every n-gram of every training text is
counted; nothing is pruned. The model is a table of shards, whose number grows with the corpus. Each shard holds
exact unigram counts and a filter of higher-order n-gram counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cabstand.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    map_groups,
    pack_by_bucket,
    find_run_starts,
)
from cabstand.llm.count_filter import build_filter, probe_levels, levels_to_counts
from cabstand.llm.documents import text_or_empty
from cabstand.llm.steps import materialize
from cabstand.llm.words import WordBatch, hash_ngrams

# Additive smoothing pseudocount, applied to every word and to a single unknown word.
WORD_PRIOR = 0.1
# The context count at which the interpolation weight reaches half of its maximum.
CONTEXT_PRIOR = 100.0
MAX_CONTEXT_WEIGHT = 0.4

_END_TOKEN = np.uint64(1)
_HALF_KEY_BITS = np.uint64(32)
_TOKENS_PER_FLUSH = 1 << 21
# Words are keyed by their full 64-bit hash. N-grams are keyed by shard plus 32 bits, as the resulting collision
# rate is far below the filter's error rate.
_WORD_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_NGRAM_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4")])
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class ModelMetadata:
    """Model parameters and totals, small enough to send to every task."""

    order: int
    shards: int
    tokens: int = 0
    distinct_tokens: int = 0

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition hashes into shards, preserving their order."""
        return ((hashes >> _HALF_KEY_BITS) * np.uint64(self.shards)) >> _HALF_KEY_BITS


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its metadata (``shape``), materialized ``table`` of shards and total filter cell count."""

    shape: ModelMetadata
    table: DataFrame
    cells: int

    @property
    def size_bytes(self) -> int:
        return 8 * self.cells + 16 * self.shape.distinct_tokens + 16 * self.shape.shards


def train_language_model(
    docs: DataFrame, order: int = 2, shard_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens, with one shard per ``shard_bytes`` of text.

    A null or empty text counts as one end token, and duplicate rows are counted individually. Empty input gives
    an empty model.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    texts = docs.select(text_or_empty())
    shape = ModelMetadata(order, _estimate_num_partitions(texts, shard_bytes))
    counts_df = map_batches(
        texts,
        partial(_count_ngrams, shape=shape),
        "shard bigint, is_word boolean, counts binary",
    )
    schema = (
        "shard bigint, tokens bigint, words binary, word_counts binary, cells binary"
    )
    shards_df = materialize(map_groups(counts_df, ["shard"], _build_shard, schema))
    totals = (
        coalesce(F.sum(size), lit(0))
        for size in ("tokens", length("words"), length("cells"))
    )
    num_tokens, word_bytes, cell_bytes = shards_df.agg(*totals).first()
    return LanguageModel(
        ModelMetadata(order, shape.shards, num_tokens, word_bytes // 8),
        shards_df,
        cell_bytes // 8,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = 192 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per row.

    ``base_score`` is the unigram score, using exact counts smoothed by ``WORD_PRIOR``. ``score`` interpolates it
    with the higher-order n-grams in the filter, giving more weight to more frequent contexts.

    A model of up to ``broadcast_bytes`` is broadcast. A larger one stays sharded, and each block of about
    ``block_bytes`` of text looks up its distinct keys in the shards. Both strategies give the same scores.

    A null or empty text is one end token. Texts are never truncated. Null ids and duplicate rows each produce an
    output row, other columns are ignored, and empty input gives an empty result. An empty model scores 0.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    shape = model.shape
    if model.size_bytes > broadcast_bytes:
        return _score_with_shard_lookups(texts, model, block_bytes)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_collect_shards(model))

    def score_batches(batches: Batches) -> Iterator[tuple]:
        words, word_counts, cells, starts, widths = broadcast_model.value
        for chunk in split_batches(batches):
            tokens = _TokenBatch(chunk["text"], shape)
            word_keys, ngram_keys = tokens.distinct_keys()
            shards = (ngram_keys >> _HALF_KEY_BITS).astype(np.int64)
            levels = probe_levels(
                cells, ngram_keys.astype(np.uint32), starts[shards], widths[shards]
            )
            yield chunk["doc_id"], *tokens.scores(
                _lookup_counts(word_keys, words, word_counts), levels
            )

    return map_batches(texts, score_batches, _SCORES_SCHEMA)


class _TokenBatch:
    """Tokens of a batch of texts and the keys of the n-grams ending at each. The end token also marks a text's start."""

    def __init__(self, texts: pa.Array, shape: ModelMetadata):
        words = WordBatch(texts)
        self.shape = shape
        self.words = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        position_in_text = np.arange(len(self.words)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        self.ends, self.grams = [], []
        for n in range(2, shape.order + 1):
            ends = np.flatnonzero(position_in_text >= n - 2)
            hashes = hash_ngrams(
                np.concatenate([np.full(n - 1, _END_TOKEN), self.words]), n
            )[ends]
            self.ends.append(ends)
            self.grams.append(
                (shape.shard_of(hashes) << _HALF_KEY_BITS) | hashes.astype(np.uint32)
            )

    def distinct_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct word and n-gram keys. ``scores`` expects lookup results in this order."""
        word_keys, self._word_at = np.unique(self.words, return_inverse=True)
        ngram_keys, self._gram_at = np.unique(
            np.concatenate(self.grams), return_inverse=True
        )
        return word_keys, ngram_keys

    def scores(
        self, word_counts: np.ndarray, ngram_levels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        counts = word_counts[self._word_at].astype(np.float64)
        is_known = (counts > 0).astype(np.int64)
        unigram_probs = (counts + WORD_PRIOR) / (
            self.shape.tokens + WORD_PRIOR * (self.shape.distinct_tokens + 1)
        )
        probs = unigram_probs.copy()
        estimates_by_order = np.split(
            levels_to_counts(ngram_levels)[self._gram_at],
            np.cumsum(list(map(len, self.ends)))[:-1],
        )
        for ends, estimates in zip(self.ends, estimates_by_order):
            context_counts = counts[ends - 1]
            # An n-gram cannot be more frequent than its prefix or suffix; capping removes many false positives.
            estimates = np.minimum(estimates, np.minimum(context_counts, counts[ends]))
            weight = (
                MAX_CONTEXT_WEIGHT * context_counts / (context_counts + CONTEXT_PRIOR)
            )
            probs[ends] = (
                weight * estimates / np.maximum(context_counts, 1)
                + (1 - weight) * probs[ends]
            )
            counts = np.zeros(len(counts))
            counts[ends] = estimates
        per_token = is_known, np.log10(unigram_probs), np.log10(probs)
        return np.diff(self.offsets), *(
            np.add.reduceat(values, self.offsets[:-1]) for values in per_token
        )


def _estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of ``partition_bytes`` the texts need, including a fixed overhead per row."""
    return math.ceil(
        (texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / partition_bytes
    )


def _count_ngrams(batches: Batches, shape: ModelMetadata) -> Iterator[tuple]:
    """Pre-aggregate counts before the shuffle, so even the most frequent n-gram emits one record per flush."""

    def flush(pending: list[_TokenBatch]) -> Iterator[tuple]:
        words, counts = np.unique(
            np.concatenate([batch.words for batch in pending]), return_counts=True
        )
        shards, blobs = pack_by_bucket(
            np.rec.fromarrays([words, counts], _WORD_COUNT_DTYPE), shape.shard_of(words)
        )
        yield shards, [True] * len(shards), blobs
        ngrams, counts = np.unique(
            np.concatenate([keys for batch in pending for keys in batch.grams]),
            return_counts=True,
        )
        shards, blobs = pack_by_bucket(
            np.rec.fromarrays([ngrams.astype(np.uint32), counts], _NGRAM_COUNT_DTYPE),
            ngrams >> _HALF_KEY_BITS,
        )
        yield shards, [False] * len(shards), blobs

    pending = []
    for chunk in split_batches(batches):
        pending.append(_TokenBatch(chunk["text"], shape))
        if sum(len(batch.words) for batch in pending) >= _TOKENS_PER_FLUSH:
            yield from flush(pending)
            pending = []
    if pending:
        yield from flush(pending)


def _build_shard(rows: Iterator[dict]) -> Iterator[Sequence]:
    blobs = {True: bytearray(), False: bytearray()}
    for row in rows:
        blobs[row["is_word"]] += row["counts"]
    words, word_counts = _sum_counts_by_key(
        np.frombuffer(blobs[True], _WORD_COUNT_DTYPE)
    )
    cells = build_filter(
        *_sum_counts_by_key(np.frombuffer(blobs[False], _NGRAM_COUNT_DTYPE))
    )
    yield [row["shard"]], [word_counts.sum()], [words.tobytes()], [
        word_counts.tobytes()
    ], [cells.tobytes()]


def _sum_counts_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(records["key"])
    keys = records["key"][order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(
        records["count"][order].astype(np.int64), starts
    )


def _lookup_counts(
    keys: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not len(words):
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(words, keys), len(words) - 1)
    return np.where(words[indices] == keys, counts[indices], 0)


def _collect_shards(model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Collect a small model's shards into flat arrays. Shards without n-grams point to a trailing empty cell."""
    shape = model.shape
    word_starts = np.zeros(shape.shards + 1, np.int64)
    for shard, word_bytes in model.table.select("shard", length("words")).collect():
        word_starts[shard + 1 :] += word_bytes // 8
    words = np.zeros(shape.distinct_tokens, np.uint64)
    word_counts = np.zeros(shape.distinct_tokens, np.int64)
    cells = np.zeros(model.cells + 1, np.uint64)
    offset = 0
    starts = np.full(shape.shards, model.cells)
    widths = np.ones(shape.shards, np.uint64)
    for row in model.table.toLocalIterator():
        word_slice = slice(*word_starts[row.shard : row.shard + 2])
        width = len(row.cells) // 8
        words[word_slice], word_counts[word_slice] = np.frombuffer(
            row.words, np.uint64
        ), np.frombuffer(row.word_counts, np.int64)
        cells[offset : offset + width] = np.frombuffer(row.cells, np.uint64)
        starts[row.shard], widths[row.shard] = offset, width
        offset += width
    return words, word_counts, cells, starts, widths


def _score_with_shard_lookups(
    texts: DataFrame, model: LanguageModel, block_bytes: int
) -> DataFrame:
    """Score texts against a sharded model. Each block requests a key only once, so frequent words cause no skew."""
    block_id = pmod(
        xxhash64("doc_id", "text", spark_partition_id()),
        lit(_estimate_num_partitions(texts, block_bytes)),
    )
    blocks_df = texts.withColumn("block", block_id)
    schema = "shard bigint, block bigint, is_word boolean, values binary"
    requests_df = map_groups(
        blocks_df, ["block"], partial(_build_lookup_requests, shape=model.shape), schema
    )
    shards_and_requests_df = model.table.unionByName(
        requests_df, allowMissingColumns=True
    )
    responses_df = map_groups(
        shards_and_requests_df,
        ["shard"],
        _serve_lookup_requests,
        schema,
        order=["block"],
    )
    shape = model.shape

    def score_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _TokenBatch(docs["text"].combine_chunks(), shape)
        tokens.distinct_keys()
        sorted_responses = responses.sort_by(
            [("is_word", "ascending"), ("shard", "ascending")]
        ).to_pylist()
        levels, counts = (
            b"".join(row["values"] for row in group)
            for _, group in groupby(sorted_responses, itemgetter("is_word"))
        )
        scores = tokens.scores(
            np.frombuffer(counts, np.int64), np.frombuffer(levels, np.uint8)
        )
        return pa.table(
            [docs["doc_id"], *scores],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )

    return (
        blocks_df.repartition("block")
        .groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _build_lookup_requests(
    rows: Iterator[dict], shape: ModelMetadata
) -> Iterator[Sequence]:
    rows = list(rows)
    words, ngrams = _TokenBatch(
        pa.array([row["text"] for row in rows], pa.large_string()), shape
    ).distinct_keys()
    for is_word, keys, key_shards in (True, words, shape.shard_of(words)), (
        False,
        ngrams.astype(np.uint32),
        ngrams >> _HALF_KEY_BITS,
    ):
        shards, blobs = pack_by_bucket(keys, key_shards)
        yield shards, [rows[0]["block"]] * len(shards), [is_word] * len(shards), blobs


def _serve_lookup_requests(rows: Iterator[dict]) -> Iterator[Sequence]:
    """Serve one shard's lookup requests. The shard's data row, if any, has a null block and so sorts first."""
    words = np.zeros(0, np.uint64)
    word_counts = np.zeros(0, np.int64)
    cells = np.zeros(1, np.uint64)
    for row in rows:
        if row["block"] is None:
            words = np.frombuffer(row["words"], np.uint64)
            cells = np.frombuffer(row["cells"], np.uint64)
            word_counts = np.frombuffer(row["word_counts"], np.int64)
            continue
        if row["is_word"]:
            values = _lookup_counts(
                np.frombuffer(row["values"], np.uint64), words, word_counts
            )
        else:
            keys = np.frombuffer(row["values"], np.uint32)
            values = probe_levels(
                cells,
                keys,
                np.zeros(len(keys), np.int64),
                np.full(len(keys), len(cells), np.uint64),
            )
        yield [row["shard"]], [row["block"]], [row["is_word"]], [values.tobytes()]
