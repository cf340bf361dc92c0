from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import avg, col

from cabstand.llm import queries
from cabstand.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    max_allowed_rejections,
    drop_rule_failures,
    compute_text_signals,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id bigint, good boolean"
CUTOFF_COLUMNS = {"stratum": "string", "rule": "string", "cutoff": "bigint"}


def compute_base_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b\n", "<#>\r\n", "\n", " "]
    repetitive_rows = [
        (doc_id, "".join(rng.choices(parts, k=doc_id))) for doc_id in range(120)
    ]
    rows = [
        *make_edge_case_documents(),
        *repetitive_rows,
        (200, "a " * 8),
        (201, "a " * 9),
        (202, generate_text(1, 9_000) * 2),
    ]
    signals_df = compute_text_signals(create_documents_df(spark, rows))
    assert "Python" not in get_physical_plan(signals_df)
    assert_same_rows(
        collect_sorted_rows(signals_df, "doc_id", *BASE_COLUMNS),
        [(doc_id, *compute_base_signals(text)) for doc_id, text in rows],
    )


def test_max_allowed_rejections_matches_exact_binomial_bound(spark):
    def exact_bound(trials: int) -> int:
        pmf = (
            Fraction(math.comb(trials, k) * 19 ** (trials - k), 20**trials)
            for k in range(trials + 1)
        )
        cdf = 0
        return (
            next(
                k
                for k, prob in enumerate(pmf)
                if (cdf := cdf + prob) > Fraction(1, 100)
            )
            - 1
        )

    trial_counts = [0, 1, 89, 90, 500, 3_000]
    bounds_df = create_df(spark, {"n": "bigint"}, zip(trial_counts)).select(
        "n", max_allowed_rejections(col("n"), 0.05, 0.01)
    )
    assert collect_sorted_rows(bounds_df) == [(n, exact_bound(n)) for n in trial_counts]
    assert (exact_bound(89), exact_bound(90)) == (-1, 0)


def test_cutoffs_bound_false_rejection_rate_per_stratum_on_unlabelled_documents(spark):
    rng, rows, labels = random.Random(2), [], []
    for stratum, mean_symbols, count in (
        ("plain", 20, 4_000),
        (None, 200, 4_000),
        ("rare", 20, 60),
    ):
        for _ in range(count):
            is_good = rng.random() < 0.5
            n_symbols = int(rng.expovariate(1 / mean_symbols) * (1 if is_good else 4))
            rows.append(
                (len(rows), stratum, 100, 5_000, n_symbols, 0, 1, 0, 0, int(is_good))
            )
            labels += [(len(rows) - 1, is_good)] * (len(rows) % 2)
    numeric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_capitals",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
        "truth",
    ]
    signals_df = create_df(
        spark,
        {"doc_id": "bigint", "stratum": "string"}
        | dict.fromkeys(numeric_columns, "bigint"),
        rows,
    )
    cutoffs_df = calibrate_cutoffs(
        signals_df,
        spark.createDataFrame([*labels, (1, None), (None, True)], LABELS_SCHEMA),
        risk=0.2,
    )
    cutoff_by_stratum = dict(collect_sorted_rows(cutoffs_df, "stratum", "cutoff"))
    assert (
        cutoff_by_stratum.keys() == {"plain", None}
        and cutoff_by_stratum[None] > 5 * cutoff_by_stratum["plain"]
    )
    unlabelled_df = apply_cutoffs(signals_df.filter("doc_id % 2 = 1"), cutoffs_df)
    rates_df = unlabelled_df.groupBy("stratum", "truth").agg(
        avg((~col("kept")).cast("int"))
    )
    rejection_rates = {
        (stratum, truth): rate for stratum, truth, rate in collect_sorted_rows(rates_df)
    }
    for stratum, mean_symbols in ("plain", 20), (None, 200):
        # The bound applies to the true rate, derived from the exponential distribution; the unlabelled half only estimates it.
        true_rate = math.exp(-(5 * cutoff_by_stratum[stratum] + 1) / mean_symbols)
        assert (
            0.02 < true_rate <= 0.2 / 4
            and abs(rejection_rates[stratum, 1] - true_rate) < 0.02
        )
        assert rejection_rates[stratum, 0] > 0.3
    assert rejection_rates["rare", 0] == rejection_rates["rare", 1] == 0


def test_thresholds_are_inclusive_and_columns_are_preserved(spark):
    twenty_words = " ".join(f"w{i:04d}" for i in range(20))
    texts = [
        twenty_words,
        twenty_words[6:],
        twenty_words.replace("w", "#", 5),
        twenty_words.replace("w", "#", 6),
        None,
        f"{twenty_words} {twenty_words}",
    ]
    docs_df = create_documents_df(
        spark,
        [(2 * i, text) for i, text in enumerate(texts)]
        + [(1, texts[3]), (0, twenty_words)],
    )
    filtered_df = drop_rule_failures(
        docs_df, create_df(spark, CUTOFF_COLUMNS, [(None, "symbols", 50)])
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id IN (0, 1, 4)")
    )


def test_empty_input_and_labels_return_no_rows(spark):
    signals_df = compute_text_signals(create_documents_df(spark, []))
    assert (
        apply_cutoffs(
            signals_df,
            calibrate_cutoffs(signals_df, spark.createDataFrame([], LABELS_SCHEMA)),
        ).count()
        == 0
    )


def test_query_matches_brute_force_and_rejects_base_rule_failures(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    actual = collect_sorted_rows(
        queries.quality_rules(spark, sample_dir),
        "doc_id",
        *BASE_COLUMNS,
        "base_failed",
        "kept",
    )
    assert len(actual) == len(texts)
    for doc_id, *signals, base_failed, is_kept in actual:
        assert tuple(signals) == compute_base_signals(texts[doc_id])
        assert base_failed == (signals[0] < 20 or 100 * signals[4] > 30 * signals[0])
        assert not (base_failed and is_kept)
