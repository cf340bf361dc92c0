"""Quality classifier that predicts graded ratings by ordinal regression on hashed text features."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, size, xxhash64

from cabstand.llm.batches import (
    Batches,
    split_batches,
    concat_texts,
    map_batches,
    make_text_udf,
)
from cabstand.llm.documents import text_or_empty
from cabstand.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from cabstand.llm.steps import materialize
from cabstand.llm.words import WordBatch
from cabstand.operators.ranking import first_per_group
from cabstand.storage.scratch import scratch_scope

_FEATURE_HASH_BITS = 19
_STEM_BYTES = 5
_NUM_BINS = 16
# Feature vector layout: hashed words, hashed stems, byte values, then bins for four document-level statistics.
_STEM_OFFSET = 1 << _FEATURE_HASH_BITS
_BYTE_OFFSET = 2 * _STEM_OFFSET
_BIN_OFFSET = _BYTE_OFFSET + 256
_NUM_FEATURES = _BIN_OFFSET + 4 * _NUM_BINS
_MODEL_SCHEMA = "features array<int>, weights array<double>, grades array<bigint>, thresholds array<double>"


@scratch_scope()
def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_entries: int = 12_000_000,
) -> OrdinalModel | None:
    """Train a model on the documents labelled in ``ratings`` (``doc_id``, integer ``grade``; higher is better).

    The model is fitted on the driver, on at most ``max_examples`` rated documents sampled by a hash of their
    ids. Long texts reduce the sample size instead of being truncated: the sample is capped at ``max_entries``
    sparse feature entries (about two per distinct word in each text), but always has at least one example.

    Null ids and null grades are ignored. A document with multiple ratings gets the lowest, and texts are
    deduplicated by id. Returns None if there are no training examples.
    """
    grades = (
        ratings.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_grades = grades.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_grades.orderBy(_sample_order_key(), "doc_id").limit(max_examples)
    rated = docs.select("doc_id", text_or_empty()).join(broadcast(sample), "doc_id")

    def featurize(batches: Batches) -> Iterator[tuple]:
        for chunk in split_batches(batches):
            features = extract_text_features(chunk["text"])
            order = np.argsort(features.rows, kind="stable")
            offsets = np.searchsorted(
                features.rows[order], np.arange(len(chunk) + 1)
            ).astype(np.int32)
            arrays = (
                pa.ListArray.from_arrays(offsets, values[order])
                for values in (features.columns, features.values)
            )
            yield chunk["doc_id"], chunk["grade"], *arrays

    schema = "doc_id bigint, grade bigint, features array<int>, values array<float>"
    examples = materialize(
        map_batches(first_per_group(rated, ["doc_id"], ["text"]), featurize, schema)
    )
    if not (
        example_sizes := sorted(
            examples.select(_sample_order_key(), size("features")).collect()
        )
    ):
        return None
    sample_keys, entry_counts = zip(*example_sizes)
    n_examples = max(np.searchsorted(np.cumsum(entry_counts), max_entries, "right"), 1)
    model = _fit_model(
        examples.filter(_sample_order_key() <= sample_keys[n_examples - 1])
        .toArrow()
        .sort_by("doc_id")
    )
    pa.default_memory_pool().release_unused()
    return model


def model_to_table(spark: SparkSession, model: OrdinalModel | None) -> DataFrame:
    """Serialize a model as a single row so it can be saved and reused across corpora. None yields no rows."""
    if model is None:
        return spark.createDataFrame([], _MODEL_SCHEMA)
    nonzero = np.flatnonzero(model.weights)
    row = [
        values.tolist()
        for values in (nonzero, model.weights[nonzero], model.grades, model.thresholds)
    ]
    return spark.createDataFrame([row], _MODEL_SCHEMA)


def model_from_table(table: DataFrame) -> OrdinalModel | None:
    """Deserialize a model from the output of ``model_to_table``."""
    if (row := table.first()) is None:
        return None
    weights = np.zeros(_NUM_FEATURES)
    weights[row.features] = row.weights
    return OrdinalModel(weights, np.array(row.grades), np.array(row.thresholds))


def _sample_order_key() -> Column:
    """Return the hash of ``doc_id`` that determines the sampling order."""
    return xxhash64(col("doc_id").cast("bigint"))


def _fit_model(examples: pa.Table) -> OrdinalModel:
    rows = np.repeat(
        np.arange(len(examples), dtype=np.int32),
        pc.list_value_length(examples["features"]),
    )
    entries = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    return fit_ordinal(
        SparseRows(len(examples), rows, *entries),
        examples["grade"].to_numpy(),
        _NUM_FEATURES,
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is the probability of ``min_grade`` or better, and a row is kept if it is at least
    ``min_probability``. If ``model`` is None, both scores are null and all rows are kept. A null text is scored
    as an empty string, and long texts are not truncated. Rows with null ids and duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    graded = docs.select(
        "doc_id", _predict_grade(docs, model, min_grade).alias("grade")
    ).select("doc_id", "grade.*")
    return graded.withColumn(
        "kept", coalesce(col("tail_probability") >= min_probability, lit(True))
    )


def drop_low_grades(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` keeps, preserving all columns. Does not shuffle."""
    return (
        docs
        if model is None
        else docs.filter(
            _predict_grade(docs, model, min_grade).tail_probability >= min_probability
        )
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract word, stem and byte frequencies and four binned document-level statistics from each text."""
    words = WordBatch(texts)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    text_indices = np.arange(len(texts))
    word_rows = np.repeat(text_indices, n_words)
    parts = []
    for feature_offset, terms in (0, hashes), (_STEM_OFFSET, words.hashes(_STEM_BYTES)):
        buckets = (terms >> np.uint64(64 - _FEATURE_HASH_BITS)).astype(np.int64)
        pairs, counts = np.unique(
            (word_rows << _FEATURE_HASH_BITS) | buckets, return_counts=True
        )
        rows = pairs >> _FEATURE_HASH_BITS
        # Term frequency per 100 words, clipped to 1 so that neither text length nor a few common words dominate.
        parts.append(
            (
                rows,
                feature_offset + (pairs & (_STEM_OFFSET - 1)),
                np.minimum(100 * counts / n_words[rows], 1),
            )
        )

    data, offsets = concat_texts(texts)
    codes = np.frombuffer(data, np.uint8)
    n_bytes = np.diff(offsets)
    byte_counts = np.array(
        [
            np.bincount(codes[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    rows, values = np.nonzero(byte_counts)
    parts.append(
        (
            rows,
            _BYTE_OFFSET + values,
            4 * np.sqrt(byte_counts[rows, values] / n_bytes[rows]),
        )
    )

    # Vocabulary grows as a power of length (Heaps' law), so the exponent measures diversity regardless of length.
    diversity = np.log1p(np.bincount(parts[0][0], minlength=len(texts))) / np.log(
        2 + n_words
    )
    n_adjacent_dups = np.bincount(
        word_rows[1:][(hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])],
        minlength=len(texts),
    )
    stats = (
        np.log2(1 + n_words) / 16,
        n_bytes / (1 + n_words) / 16,
        1 - diversity,
        n_adjacent_dups / (1 + n_words),
    )
    for i, stat in enumerate(stats):
        # Thermometer encoding: set every bin up to the value, so that nearby values share most of their weights.
        rows, bins = np.nonzero(stat[:, None] * _NUM_BINS > np.arange(1, _NUM_BINS + 1))
        parts.append((rows, _BIN_OFFSET + i * _NUM_BINS + bins, np.ones(len(rows))))
    rows, columns, values = map(np.concatenate, zip(*parts))
    return SparseRows(
        len(texts), rows, columns.astype(np.int32), values.astype(np.float32)
    )


def _predict_grade(
    docs: DataFrame, model: OrdinalModel | None, min_grade: int
) -> Column:
    schema = "expected_grade double, tail_probability double"
    if model is None:
        return lit(None).cast(f"struct<{schema}>")
    # Safe to broadcast: the model is a fixed 8 MB regardless of the training set size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return broadcast_model.value.predict(extract_text_features(texts), min_grade)

    return make_text_udf(docs.sparkSession, predict, schema)(text_or_empty())
