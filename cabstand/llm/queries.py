"""Queries that run the corpus operators with production parameters on the documents in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, expr, length, lit

from cabstand.llm.bpe import BytePairCodec, encode_texts
from cabstand.llm.documents import read_documents, read_labels, text_or_empty
from cabstand.llm.exact_dedup import find_exact_duplicates, without_blanks
from cabstand.llm.language_model import score_texts, train_language_model
from cabstand.llm.near_duplicates import find_near_duplicates
from cabstand.llm.ordinal import OrdinalModel
from cabstand.llm.packing import pack_documents
from cabstand.llm.quality_classifier import fit_quality_model, grade_documents
from cabstand.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    compute_text_signals,
)
from cabstand.llm.repeated_passages import find_repeated_passages
from cabstand.llm.sharding import assign_shards
from cabstand.llm.steps import materialize
from cabstand.llm.vocabulary import get_tokenizer_path
from cabstand.llm.word_tokenizer import WordTokenizer

# Quality grades, from worst to best: junk, well-formed but toxic text, and well-formed non-toxic text.
JUNK, TOXIC, CLEAN = range(3)

_RECORD_HEADER_BYTES = 8


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, keeping the longest in each group (the first on ties)."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), normalize=without_blanks, prefer=length
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and filter result, using cutoffs calibrated per language on the labelled set."""
    signals = materialize(
        compute_text_signals(read_documents(spark, data_dir), stratum="lang")
    )
    labels = read_labels(spark, data_dir).selectExpr("doc_id", "quality = 1 AS good")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_cutoffs(signals, calibrate_cutoffs(signals, labels))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def feistel_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Shuffle documents into shards of equal row count, returning each one's stored size, checksum and position."""
    text = text_or_empty().cast("binary")
    size = (length(text).cast("bigint") + _RECORD_HEADER_BYTES).alias("size")
    records = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", size, crc32(text).alias("text_crc32")
        )
    )
    sharded = assign_shards(records, shards, seed, order_by=records.columns)
    return sharded.selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Return the number of bytes in duplicated substrings for each document, and a digest of the remaining bytes.

    A 50-word passage is often shorter than ``min_bytes`` and so is missed by those metrics. The output therefore
    also includes ``text`` with later copies of passages removed, and ``n_passage_bytes``, the bytes removed from it.
    """
    passages = find_repeated_passages(
        read_documents(spark, data_dir), min_bytes, keep_first=False, and_clean=True
    )
    return passages.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.length) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_bytes - octet_length(text) AS n_passage_bytes",
        "text",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_documents(spark, data_dir), byte_codec(tokenizer_dir), and_decode=True
    )
    digests = "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    return encoded.selectExpr("doc_id", "n_tokens", *digests)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates as connected components, linking at a Jaccard similarity of 0.8 on 5-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus; the other 10% is ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = expr("coalesce(crc32(CAST(doc_id AS STRING)) % 10 = 0, false)").alias(
        "held_out"
    )
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.shape.tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of being clean; it is kept if that is at least 0.5."""
    return grade_documents(
        read_documents(spark, data_dir), quality_model(spark, data_dir), CLEAN
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each piece."""
    return pack_documents(
        read_documents(spark, data_dir), word_tokenizer(tokenizer_dir)
    )


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel | None:
    """Train the quality classifier on the labelled documents, excluding well-formed text of unknown toxicity."""
    grade = expr(
        f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN decode(toxic, 1, {TOXIC}, 0, {CLEAN}) END"
    )
    ratings = read_labels(spark, data_dir).select("doc_id", grade.alias("grade"))
    return fit_quality_model(read_documents(spark, data_dir), ratings)


def byte_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the byte-level BPE codec used to encode and count tokens."""
    return BytePairCodec.from_rank_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def word_tokenizer(tokenizer_dir: str | None = None) -> WordTokenizer:
    """Load the word-level tokenizer used for training sequences."""
    return WordTokenizer(get_tokenizer_path("word_bpe_49k.json", tokenizer_dir))
