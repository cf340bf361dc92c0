from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cabstand.llm import queries
from cabstand.llm.count_filter import build_filter, probe_levels
from cabstand.llm.language_model import (
    CONTEXT_PRIOR,
    MAX_CONTEXT_WEIGHT,
    score_texts,
    train_language_model,
)
from tests.llm.corpora import (
    Document,
    create_documents_df,
    split_lowercase_words,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def brute_force_scores(train_rows: list[Document], rows: list[Document]) -> list[tuple]:
    """Return the base columns and an exact-count bigram score per row. None marks the document boundary."""
    unigrams, bigrams = Counter(), Counter()
    for _, text in train_rows:
        words = split_lowercase_words(text)
        unigrams.update([*words, None])
        bigrams.update(zip([None, *words], [*words, None]))
    smoothed_total = unigrams.total() + 0.1 * (len(unigrams) + 1)
    results = []
    for doc_id, text in rows:
        tokens, base_score, score = [*split_lowercase_words(text), None], 0.0, 0.0
        for prev_token, token in zip([None, *tokens], tokens):
            unigram_prob = (unigrams[token] + 0.1) / smoothed_total
            weight = (
                MAX_CONTEXT_WEIGHT
                * unigrams[prev_token]
                / (unigrams[prev_token] + CONTEXT_PRIOR)
            )
            base_score += math.log10(unigram_prob)
            score += math.log10(
                weight * bigrams[prev_token, token] / max(unigrams[prev_token], 1)
                + (1 - weight) * unigram_prob
            )
        results.append(
            (
                doc_id,
                len(tokens),
                sum(token in unigrams for token in tokens),
                base_score,
                score,
            )
        )
    return results


def generate_markov_text(seed: int) -> str:
    """Generate text from a second-order Markov chain, where the previous two words usually determine the next."""
    rng = random.Random(seed)
    word_ids = [seed % 30, 1]
    for _ in range(200):
        word_ids.append(
            (word_ids[-1] + word_ids[-2]) % 30
            if rng.random() < 0.8
            else rng.randrange(30)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = np.arange(40_000, dtype=np.uint32)
    counts = np.minimum(rng.zipf(1.8, 20_000), 2**40)
    cells = build_filter(keys[:20_000], counts)
    levels = probe_levels(
        cells,
        keys,
        np.zeros(len(keys), np.int64),
        np.full(len(keys), len(cells), np.uint64),
    )
    errors = levels - np.append(np.floor(np.log2(counts)) + 1, np.zeros(20_000))
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.002
    )


def test_held_out_scores_reward_word_order_and_match_without_broadcast(spark):
    train_rows = [
        *((seed, generate_markov_text(seed)) for seed in range(400)),
        *make_edge_case_documents()[::2],
    ]
    model = train_language_model(
        create_documents_df(spark, train_rows), order=3, shard_bytes=20_000
    )
    words = generate_markov_text(1_000).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
        *make_edge_case_documents(),
    ]
    scores = collect_sorted_rows(
        score_texts(create_documents_df(spark, rows), model), *BASE_COLUMNS, "score"
    )
    assert_same_rows(
        [row[:-1] for row in scores],
        [row[:-1] for row in brute_force_scores(train_rows, rows)],
    )
    ordered, shuffled = (row for row in scores if row[0] in (1, 2))
    assert ordered[4] > ordered[3] + 20 and shuffled[4] < shuffled[3] + 5
    assert_same_rows(
        collect_sorted_rows(
            score_texts(
                create_documents_df(spark, rows),
                model,
                broadcast_bytes=0,
                block_bytes=50_000,
            )
        ),
        scores,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handles_empty_training_and_scoring_input(spark, broadcast_bytes):
    model = train_language_model(create_documents_df(spark, []))
    scores_df = score_texts(
        create_documents_df(spark, [(1, "a b"), (2, None)]), model, broadcast_bytes
    )
    assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert (
        score_texts(create_documents_df(spark, []), model, broadcast_bytes).count() == 0
    )


def test_query_matches_exact_counts(spark, sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows]
    expected = brute_force_scores(
        [row for row, is_held_out in zip(rows, held_out_mask) if not is_held_out], rows
    )
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, sample_dir),
        *BASE_COLUMNS,
        "score",
        "held_out",
        "train_tokens",
    )
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    train_tokens = sum(
        row[1] for row, is_held_out in zip(expected, held_out_mask) if not is_held_out
    )
    assert [row[5:] for row in actual] == [
        (is_held_out, train_tokens) for is_held_out in held_out_mask
    ]
    assert sum(
        abs(actual_row[4] - expected_row[4])
        for actual_row, expected_row in zip(actual, expected)
    ) < 0.03 * sum(row[1] for row in actual)
    assert sum(row[4] - row[3] for row in actual if row[5]) > 0
