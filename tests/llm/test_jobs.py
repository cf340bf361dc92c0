from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cabstand.llm.__main__ import main
from cabstand.llm.token_counts import EDITS_TYPE
from tests.llm.corpora import create_documents_df, replace_random_words, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a CLI command and reads its output from a directory named after the command."""

    def run_command(command: str, *args):
        main([command, *map(str, args), "--output", str(tmp_path / command)])
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def test_filters_fitted_on_one_corpus_apply_to_another(spark, tmp_path, job):
    # The low-quality text is synthetic.
    rows = [
        (doc_id, generate_text(doc_id, 30).replace(" ", " " if doc_id % 5 else "$$$ "))
        for doc_id in range(420)
    ]
    train_path = tmp_path / "known"
    holdout_path = tmp_path / "new"
    labels_path = tmp_path / "labels"
    create_documents_df(spark, rows[:400]).write.parquet(str(train_path))
    create_documents_df(spark, rows[400:]).write.parquet(str(holdout_path))
    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 5 > 0 AS good", "int(id % 5 > 0) AS grade"
    )
    labels_df.write.parquet(str(labels_path))
    expected = [row for row in rows[400:] if row[0] % 5]

    job("calibrate-rules", train_path, labels_path, "--stratum", "source")
    rule_filtered_df = job(
        "filter-by-rules",
        holdout_path,
        tmp_path / "calibrate-rules",
        "--stratum",
        "source",
    )
    job("fit-grades", train_path, labels_path)
    grade_filtered_df = job("filter-by-grade", holdout_path, tmp_path / "fit-grades", 1)
    assert (
        collect_sorted_rows(rule_filtered_df, "doc_id", "text")
        == collect_sorted_rows(grade_filtered_df, "doc_id", "text")
        == expected
    )


def test_chained_jobs_dedup_pack_and_shard_documents(spark, tmp_path, job):
    first_text = generate_text(1, 100)
    second_text = generate_text(2, 100)
    rows = [
        (1, first_text),
        (2, first_text.replace(" ", "\n")),
        (3, replace_random_words(first_text, 0, 1)),
        (4, f"{second_text}\n{first_text}"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "raw"))
    assert job("drop-copies", tmp_path / "raw").count() == 3
    components_df = job(
        "link-near-copies", tmp_path / "drop-copies", "--threshold", "0.85"
    )
    assert collect_sorted_rows(components_df, "doc_id", "component_id", "n_links") == [
        (1, 1, 1),
        (3, 1, 1),
        (4, 4, 0),
    ]
    job("drop-near-copies", tmp_path / "drop-copies")
    deduped_df = job("cut-repeats", tmp_path / "drop-near-copies")
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, first_text),
        (4, f"{second_text}\n"),
    ]
    sequences_df = job("pack", tmp_path / "cut-repeats", "--capacity", 64)
    main(
        [
            "shard",
            str(tmp_path / "pack"),
            str(tmp_path / "shards"),
            "3",
            "--order-by",
            "sequence_id",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "ids"
    ) == collect_sorted_rows(sequences_df, "ids")


def test_score_encode_count_and_recount_jobs(spark, tmp_path, job, tiktoken_ids):
    raw_path = tmp_path / "raw"
    create_documents_df(spark, [(1, "one small text")]).write.parquet(str(raw_path))
    assert collect_sorted_rows(
        job("score", raw_path, raw_path), "n_tokens", "n_known"
    ) == [(4, 4)]
    assert np.frombuffer(
        job("encode", raw_path).first().ids, "<u4"
    ).tolist() == tiktoken_ids("one small text")
    edits = expr("array((4, 5, 'rather unwieldy'))").cast(EDITS_TYPE)
    job("count-tokens", raw_path).withColumn("edits", edits).write.parquet(
        str(tmp_path / "edited")
    )
    text, token_count = (
        job("recount-tokens", tmp_path / "edited").select("text", "n_tokens").first()
    )
    assert (text, token_count) == ("one rather unwieldy text", len(tiktoken_ids(text)))
