"""Exact deduplication: group by a 128-bit content hash, then compare bytes so that collisions never merge texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from cabstand.llm.documents import (
    WHITESPACE_PATTERN,
    DOC_KEY,
    key_to_doc_id,
    filter_kept_rows,
    select_keyed_texts,
)
from cabstand.llm.joins import lookup_join, bloom_prefilter, broadcast_if_small
from cabstand.llm.steps import materialize, stored

TextFunction = Callable[[Column], Column]


def without_blanks(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction | None = None,
    prefer: TextFunction | None = None,
    hash_bits: int = 128,
) -> DataFrame:
    """Group rows with identical texts and select one row to keep per group.

    Texts are compared after applying ``normalize``. The row whose original text has the highest ``prefer`` value
    is kept, with ties broken by the smallest id. Lowering ``hash_bits`` is slower but never changes the result.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the id of the kept row), ``group_size``, ``kept``
    and the ``text_sha256`` of the normalised text. Null and empty texts form one group. Duplicate rows are counted
    individually, and exactly one row per group is kept. Null ids sort last in ties. Texts are never truncated,
    other columns are ignored, and empty input gives an empty result.
    """
    marked_df = _mark_duplicates(docs, normalize, prefer, hash_bits)
    id_cols = key_to_doc_id().alias("doc_id"), key_to_doc_id("keeper").alias("keep_id")
    return marked_df.select(*id_cols, "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction | None = None,
    prefer: TextFunction | None = None,
    hash_bits: int = 128,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return filter_kept_rows(
        docs,
        _mark_duplicates(docs, normalize, prefer, hash_bits).filter("group_size > 1"),
    )


@stored
def _mark_duplicates(
    docs: DataFrame,
    normalize: TextFunction | None,
    prefer: TextFunction | None,
    bits: int,
) -> DataFrame:
    text = col("text")
    content = (normalize(text) if normalize else text).cast("binary")
    texts = (
        select_keyed_texts(docs)
        .select(
            *DOC_KEY,
            content.alias("content"),
            (-prefer(text) if prefer else lit(0)).alias("rank"),
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("hash", unhex(substring("text_sha256", 1, bits // 4)))
    )
    marked_df = _mark_duplicates_by_hash(texts)
    collisions_df = _find_hash_collisions(texts, marked_df.filter("group_size > 1"))
    if collisions_df.isEmpty():
        return marked_df
    # Resolve collisions by appending the content bytes to any hash shared by different texts.
    with_variants_df = texts.join(broadcast_if_small(collisions_df), "hash", "left")
    dedup_key = when(col("variants") > 1, concat("hash", "content")).otherwise(
        col("hash")
    )
    return _mark_duplicates_by_hash(with_variants_df.withColumn("hash", dedup_key))


def _mark_duplicates_by_hash(texts: DataFrame) -> DataFrame:
    """Mark duplicates, shuffling only hashes. Partial aggregation means each task emits one row per group."""
    hashes_df = materialize(
        texts.select(
            *DOC_KEY,
            "rank",
            "hash",
            "text_sha256",
            monotonically_increasing_id().alias("place"),
        )
    )
    best_row = F.min(struct("rank", *DOC_KEY, "place")).alias("best")
    groups_df = materialize(
        hashes_df.groupBy("hash")
        .agg(count("*").alias("copies"), best_row)
        .filter("copies > 1")
    )
    return lookup_join(
        hashes_df, groups_df, ["hash"], "left", size="copies"
    ).selectExpr(
        *DOC_KEY,
        "coalesce(best.doc, doc) AS keeper",
        "coalesce(copies, 1L) AS group_size",
        "coalesce(best.place = place, true) AS kept",
        "text_sha256",
    )


def _find_hash_collisions(texts: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the hashes shared by different contents, with the distinct count in ``variants``.

    The comparison shuffles a text once per task that read it. Only the rows in ``candidates_df`` need checking,
    so a fixed-size Bloom filter drops as many of the others as it can beforehand.
    """
    variants_df = (
        bloom_prefilter(texts, candidates_df, DOC_KEY)
        .select("hash", "content")
        .distinct()
    )
    return materialize(
        variants_df.groupBy("hash")
        .agg(count("*").alias("variants"))
        .filter("variants > 1")
    )
