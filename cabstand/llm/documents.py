"""Schema conventions for document tables, and helpers for joining operator results back to the source rows.

A document table has an integer ``doc_id``, a string ``text`` and any number of other columns. No operator
requires IDs to be unique or non-null:

* Null text is treated as empty. A null ID sorts after all other IDs and remains null in results.
* Rows are joined on the *document key*: the ID and a hash of the text. *Duplicate rows* share both.
* Other columns are nested in a single struct so their names cannot collide with an operator's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    xxhash64,
)

from cabstand.llm.joins import hint_shuffle_hash
from cabstand.llm.steps import materialize
from cabstand.operators.ranking import first_per_group
from cabstand.sources.datasets import get_table_path

DOC_KEY = ["doc", "version"]
DOC_KEY_SCHEMA = "doc bigint, version bigint"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_NULL_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the two ``DOC_KEY`` columns. They are never null and define the sort order of the corpus."""
    non_null_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [non_null_id.alias("doc"), xxhash64(text_or_empty()).alias("version")]


def key_to_doc_id(doc_col: str = "doc") -> Column:
    """Recover the document ID from the first key column, mapping the sentinel back to null."""
    return nullif(col(doc_col), lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key and ``text``."""
    return docs.select(*key_columns(), text_or_empty())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's document key, with all original columns nested in the ``row`` struct."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``keep_flags``, which holds each row's document key and a boolean ``kept`` column.

    If duplicate rows have conflicting flags, only the row that sorts first when cast to a string is kept.
    """
    flags_by_key = keep_flags.groupBy(*DOC_KEY).agg(
        bool_and("kept").alias("all_kept"), bool_or("kept").alias("one_kept")
    )
    keys_with_drops = materialize(flags_by_key.filter("NOT all_kept"))
    keyed_df = select_keyed_rows(docs)
    kept_df = keyed_df.join(hint_shuffle_hash(keys_with_drops), DOC_KEY, "left_anti")
    keys_to_deduplicate = keys_with_drops.filter("one_kept")
    if not keys_to_deduplicate.isEmpty():
        duplicates_df = keyed_df.join(
            hint_shuffle_hash(keys_to_deduplicate), DOC_KEY, "left_semi"
        )
        kept_df = kept_df.unionByName(
            first_per_group(duplicates_df, DOC_KEY, ["CAST(row AS STRING)"])
        )
    return kept_df.select("row.*")
