"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

Each rule rejects a document when a ratio, such as the fraction of its characters that are symbols, exceeds a
cutoff. Cutoffs are calibrated per stratum on labelled documents and must pass an exact binomial test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    bool_and,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cabstand.llm.documents import NON_WHITESPACE_PATTERN, text_or_empty
from cabstand.llm.expressions import bind_once
from cabstand.llm.joins import lookup_join
from cabstand.llm.steps import materialize, stored

# Maps each rule to the (numerator, denominator) signal columns of its ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 8


def compute_text_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum`` (cast to string) and counts over the full text for each input row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts the code points in words, ``n_symbols`` the
    characters in ``#*$%&|<>`` and ``n_capitals`` the uppercase letters. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    8-gram that occurs more than once in the text.

    All counts are zero for a null or empty text, and null is treated as its own stratum. Rows with null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    return _with_signals(docs, col("doc_id"), stratum)


@stored
def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, risk: float = 0.1, confidence: float = 0.9
) -> DataFrame:
    """Calibrate per-stratum cutoffs on the documents in ``labels`` (``doc_id``, ``good``).

    If the labelled documents are an independent sample, then with probability ``confidence`` the cutoffs reject
    at most a fraction ``risk`` of the good documents in all strata simultaneously. The risk is split evenly
    across rules, and the significance level across all (stratum, rule) pairs (Bonferroni). Within a pair,
    cutoffs are tested in a fixed sequence from loose to strict, which needs no further correction. Among those
    that pass, the one that maximizes bad rejections minus good rejections is selected, with ties going to the
    loosest. The guarantee does not cover the two base checks in ``apply_cutoffs``.

    Returns ``stratum``, ``rule``, the ``cutoff`` in permille, and ``n_good``, ``good_rejected`` and
    ``bad_rejected`` on the labelled set. Rules with no net gain, or too few labels to pass the test, are omitted.
    Null labels and null ids are ignored, and a document with multiple labels is good only if all of them are.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "good"])
        .groupBy("doc_id")
        .agg(bool_and("good").alias("good"))
    )
    ratios = create_map(
        *(expr for rule in RULES for expr in (lit(rule), _rule_ratio_permille(rule)))
    )
    counts = materialize(
        signals.join(doc_labels, "doc_id")
        .select("stratum", "good", explode(ratios).alias("rule", "share"))
        .groupBy("stratum", "rule", "share")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    alpha = (1 - confidence) / max(
        counts.select("stratum", "rule").distinct().count(), 1
    )
    # Each window partition has one row per distinct permille ratio, so at most 1,001 rows.
    rule_window = Window.partitionBy("stratum", "rule")
    higher_ratios = rule_window.orderBy(desc("share")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # All cutoffs between consecutive observed ratios give the same counts; the midpoint leaves a margin on both sides.
    candidate = struct(
        F.sum(col("bad") - col("good")).over(higher_ratios).alias("gain"),
        floor((col("share") + F.min("share").over(higher_ratios)) / 2).alias("cutoff"),
        F.sum("good").over(higher_ratios).alias("good_rejected"),
        F.sum("bad").over(higher_ratios).alias("bad_rejected"),
    )
    rule_candidates = (
        counts.withColumn("candidate", candidate)
        .groupBy("stratum", "rule")
        .agg(
            F.sum("good").alias("n_good"), collect_list("candidate").alias("candidates")
        )
    )
    best = bind_once(
        max_allowed_rejections(col("n_good"), risk / len(RULES), alpha),
        lambda allowed: array_max(
            F.filter(
                "candidates", lambda c: (c.good_rejected <= allowed) & (c.gain > 0)
            )
        ),
    )
    selected = rule_candidates.withColumn("best", best).filter("best IS NOT NULL")
    return selected.select(
        "stratum",
        "rule",
        "best.cutoff",
        "n_good",
        "best.good_rejected",
        "best.bad_rejected",
    )


def max_allowed_rejections(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if none. Assumes ``alpha`` < 1/2."""

    def add_term(state: Column, k: Column) -> Column:
        total = state.total + exp(state.log_term)
        log_term = state.log_term + log((trials - k) / (k + 1) * (risk / (1 - risk)))
        largest = when(total <= alpha, k).otherwise(state.largest)
        return struct(
            log_term.alias("log_term"), total.alias("total"), largest.alias("largest")
        )

    initial_state = struct(
        (trials * log1p(lit(-risk))).alias("log_term"),
        lit(0.0).alias("total"),
        lit(-1).cast("bigint").alias("largest"),
    )
    return aggregate(
        sequence(lit(0).cast("bigint"), floor(trials * risk)), initial_state, add_term
    ).largest


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (rule names) and ``kept`` to each row of ``signals``.

    Regardless of the cutoffs, a text fails the base checks if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED_PERCENT`` percent of them are repeated. A ratio passes if it equals its cutoff or has no cutoff.
    """
    # Encode the stratum as JSON so that the null stratum also has a non-null join key.
    join_key = to_json(array("stratum")).alias("stratum_key")
    per_stratum = cutoffs.groupBy(join_key).agg(
        F.expr("map_from_entries(collect_list((rule, cutoff)))").alias("limit")
    )
    failed = [
        when(_rule_ratio_permille(rule) > try_element_at("limit", lit(rule)), rule)
        for rule in RULES
    ]
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return (
        lookup_join(
            signals.select("*", join_key),
            materialize(per_stratum),
            ["stratum_key"],
            "left",
        )
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
        )
        .withColumn("failed_rules", array_compact(array(*failed)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("stratum_key", "limit")
    )


def drop_rule_failures(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Filter to the rows that ``apply_cutoffs`` keeps, preserving all columns."""
    signals = _with_signals(docs, struct("*").alias("row"), stratum)
    return apply_cutoffs(signals, cutoffs).filter("kept").select("row.*")


def _rule_ratio_permille(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return ceil(1000 * col(numerator) / greatest(col(denominator), lit(1)))


def _with_signals(docs: DataFrame, passthrough_col: Column, stratum: str) -> DataFrame:
    text = col("text")

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return array(
            struct(
                *(count.cast("bigint").alias(name) for name, count in counts.items())
            )
        )

    all_words = regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    texts = docs.select(
        passthrough_col, col(stratum).cast("string").alias("stratum"), text_or_empty()
    )
    # The generator acts as an optimizer barrier, so pushing down a later filter cannot recompute the counts.
    signal_cols = inline(
        bind_once(
            all_words,
            lambda words: bind_once(
                all_lines, lambda lines: build_signals(words, lines)
            ),
        )
    )
    return texts.select("*", signal_cols).drop("text")


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Only the few texts with duplicate hashes need the exact comparison."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == get(ngrams, i - 1).text) | (
                ngram.text == get(ngrams, i + 1).text
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(new_words, lit(0), lambda acc, x: acc + x)

    last_start = size(words) - _WINDOW_WORDS
    starts = sequence(lit(0), last_start)
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("start")),
    )
    exact_count = bind_once(
        bind_once(sort_array(ngrams), find_repeated_starts), count_covered_words
    )
    return (
        when(last_start < 1, 0)
        .when(size(array_distinct(hashes)) > last_start, 0)
        .otherwise(exact_count)
    )
