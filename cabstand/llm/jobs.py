"""Parquet-to-Parquet jobs that wrap the corpus operators, so they can be chained in any order."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cabstand.llm import token_counts
from cabstand.llm.bpe import encode_texts
from cabstand.llm.exact_dedup import drop_exact_duplicates, without_blanks
from cabstand.llm.language_model import score_texts, train_language_model
from cabstand.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cabstand.llm.neighbourhoods import JaccardJoin
from cabstand.llm.packing import build_sequences, pack_documents
from cabstand.llm.quality_classifier import (
    drop_low_grades,
    fit_quality_model,
    model_to_table,
    model_from_table,
)
from cabstand.llm.quality_rules import (
    calibrate_cutoffs,
    drop_rule_failures,
    compute_text_signals,
)
from cabstand.llm.queries import byte_codec, word_tokenizer
from cabstand.llm.repeated_passages import remove_repeated_passages
from cabstand.llm.sharding import assign_shards, write_shards


def calibrate_rules(
    spark: SparkSession,
    documents: str,
    labels: str,
    stratum: str = "lang",
    risk: float = 0.1,
    confidence: float = 0.9,
) -> DataFrame:
    """Calibrate rule cutoffs to reject at most a fraction ``risk`` of the good documents in each stratum.

    ``labels`` must have a ``doc_id`` column and a boolean ``good`` column.
    """
    signals_df = compute_text_signals(spark.read.parquet(documents), stratum)
    return calibrate_cutoffs(signals_df, spark.read.parquet(labels), risk, confidence)


def filter_by_rules(
    spark: SparkSession, documents: str, cutoffs: str, stratum: str = "lang"
) -> DataFrame:
    """Keep the documents that pass the base checks and the ``cutoffs`` that calibrate-rules wrote."""
    return drop_rule_failures(
        spark.read.parquet(documents), spark.read.parquet(cutoffs), stratum
    )


def fit_grades(
    spark: SparkSession, documents: str, ratings: str, max_examples: int = 10_000
) -> DataFrame:
    """Fit a quality model on rated documents.

    ``ratings`` must have a ``doc_id`` column and an integer ``grade`` column; higher is better.
    """
    model = fit_quality_model(
        spark.read.parquet(documents), spark.read.parquet(ratings), max_examples
    )
    return model_to_table(spark, model)


def filter_by_grade(
    spark: SparkSession,
    documents: str,
    model: str,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Keep the documents predicted to have at least ``min_grade``, using the ``model`` written by fit-grades."""
    quality_model = model_from_table(spark.read.parquet(model))
    return drop_low_grades(
        spark.read.parquet(documents), quality_model, min_grade, min_probability
    )


def drop_copies(
    spark: SparkSession, documents: str, ignore_blanks: bool = True
) -> DataFrame:
    """Drop exact duplicates, keeping the longest text in each group and breaking ties by the smallest id."""
    return drop_exact_duplicates(
        spark.read.parquet(documents), without_blanks if ignore_blanks else None, length
    )


def link_near_copies(
    spark: SparkSession,
    documents: str,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return find_near_duplicates(
        spark.read.parquet(documents),
        JaccardJoin(shingle_words, threshold),
        count_links=True,
    )


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(
        spark.read.parquet(documents), JaccardJoin(shingle_words, threshold)
    )


def cut_repeats(
    spark: SparkSession, documents: str, min_bytes: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` that occur more than once."""
    return remove_repeated_passages(
        spark.read.parquet(documents), min_bytes, keep_first
    )


def score(
    spark: SparkSession, documents: str, training: str, order: int = 2
) -> DataFrame:
    """Score each document with an n-gram model trained on the ``training`` documents."""
    return score_texts(
        spark.read.parquet(documents),
        train_language_model(spark.read.parquet(training), order),
    )


def encode(
    spark: SparkSession, documents: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as byte-level token ids."""
    return encode_texts(spark.read.parquet(documents), byte_codec(tokenizer_dir))


def count_tokens(
    spark: SparkSession, documents: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's byte-level tokens, and keep the trees that recount-tokens needs."""
    return token_counts.count_tokens(
        spark.read.parquet(documents), byte_codec(tokenizer_dir)
    )


def recount_tokens(
    spark: SparkSession, counted: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Apply edits to counted documents, re-encoding only the affected spans.

    ``counted`` is the output of count-tokens or this job, plus an ``edits`` array of start, length and replacement.
    """
    return token_counts.recount(spark.read.parquet(counted), byte_codec(tokenizer_dir))


def pack(
    spark: SparkSession,
    documents: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the documents' word-level tokens into training sequences of at most ``capacity`` tokens."""
    packed_df = pack_documents(
        spark.read.parquet(documents),
        word_tokenizer(tokenizer_dir),
        capacity,
        with_ids=True,
    )
    return build_sequences(packed_df)


def shard(
    spark: SparkSession,
    rows: str,
    folder: str,
    shards: int,
    seed: int = 0,
    order_by: Sequence[str] = ("doc_id",),
) -> None:
    """Deterministically shuffle documents or sequences into equal-sized shards in a new ``folder``."""
    write_shards(
        assign_shards(spark.read.parquet(rows), shards, seed, order_by), folder
    )
