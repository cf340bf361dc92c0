"""Build training sequences from raw documents: quality filtering, three deduplication stages, and packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Null text is treated as empty, null IDs sort last, long texts are not truncated, extra
columns pass through regardless of name, and empty input gives empty output. The second stage removes duplicate rows.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cabstand.llm.documents import read_documents
from cabstand.llm.exact_dedup import drop_exact_duplicates, without_blanks
from cabstand.llm.near_duplicates import drop_near_duplicates
from cabstand.llm.packing import build_sequences, pack_documents
from cabstand.llm.quality_classifier import drop_low_grades
from cabstand.llm.queries import CLEAN, quality_model, word_tokenizer
from cabstand.llm.repeated_passages import (
    MIN_PASSAGE_BYTES,
    is_passage,
    remove_repeated_passages,
)
from cabstand.llm.steps import stored, read_or_compute
from cabstand.session import build_session


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as clean by a model trained on the labels in ``sf_dir``. Without labels, keep all."""
    return drop_low_grades(docs, quality_model(spark, sf_dir), CLEAN)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs, normalize=without_blanks, prefer=length)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage. Keeps all rows and recomputes ``n_chars``."""
    deduped_df = remove_repeated_passages(docs, MIN_PASSAGE_BYTES, only=is_passage)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens. An empty text becomes a single end-of-text token."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is materialized in the shared directory and deleted as soon as the next one is written.
    """

    @stored
    def apply_stages(docs: DataFrame, stages: list[tuple]) -> DataFrame:
        *upstream_stages, (_, last_stage) = stages
        return last_stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_documents(spark, sf_dir), STAGES)


def run_into(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's result under ``output`` and return the training sequences, stored in ``sequences``.

    The packed chunks match those from ``run``, with token IDs added. Stages whose directories already exist are
    skipped, so an interrupted job resumes where it stopped. Use a different ``output`` for different input documents.
    """
    *cleaning_stages, (packing_stage_name, _) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, stage in cleaning_stages:
        docs = read_or_compute(spark, output, name, partial(stage, spark, docs, sf_dir))
    chunks_df = read_or_compute(
        spark,
        output,
        packing_stage_name,
        partial(pack_documents, docs, word_tokenizer(), with_ids=True),
    )
    return read_or_compute(
        spark, output, "sequences", partial(build_sequences, chunks_df)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for each stage's result and the sequences; a rerun resumes there",
    )
    arguments = parser.parse_args()
    run_into(build_session(), arguments.data_dir, arguments.output)
