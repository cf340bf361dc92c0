from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from cabstand.llm.steps import materialize
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_corpus_tables(spark, output_dir, rows, labels) -> str:
    create_documents_df(spark, rows).write.parquet(
        str(output_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    # The low-quality text and the toxic word are synthetic.
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(100)}
    low_quality = {
        doc_id: generate_text(doc_id, 150).replace(" ", "$$$ ")
        for doc_id in range(100, 150)
    }
    toxic = {
        doc_id: f"blorg {generate_text(doc_id, 150)} blorg"
        for doc_id in range(150, 200)
    }
    passage = " ".join(clean[3].split()[20:75])
    retained_text = f"{generate_text(203, 150)} {clean[4][:220]} is a mere phrase"
    duplicates = {
        201: clean[1],
        202: replace_random_words(clean[2], 0, 1),
        203: f"{retained_text}\n{passage}\nend",
    }
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in range(200)
        if doc_id % 5
    ]
    sf_dir = write_corpus_tables(
        spark, tmp_path, (clean | low_quality | toxic | duplicates).items(), labels
    )

    docs = original_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        assert docs.dtypes == original_df.dtypes
        texts_by_stage[name] = dict(collect_sorted_rows(docs, "doc_id", "text"))
    assert texts_by_stage["quality_classifier"] == clean | duplicates
    assert texts_by_stage["exact_dedup"].keys() == {*clean, 202, 203}
    assert texts_by_stage["jaccard_join"].keys() == {*clean, 203}
    assert texts_by_stage["suffix_array_dedup"] == clean | {
        203: f"{retained_text}\n\nend"
    }
    assert docs.filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize(
    ("rows", "ids"),
    [
        ([], []),
        (make_edge_case_documents(), [None, 902, 903, 904, 904, 905, 906, 907, 2**62]),
    ],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows, ids):
    sf_dir = write_corpus_tables(
        spark,
        tmp_path,
        rows,
        [(903, 1, 0), (904, 1, None), (905, None, 0), (None, 0, 0)],
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, sf_dir).filter("piece = 0"), "doc_id"
    ) == list(zip(ids))


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def spy_stage(spark, docs, sf_dir):
        input_files.append(Path(docs.inputFiles()[0].removeprefix("file:")))
        exists_by_stage.append([file.exists() for file in input_files[1:]])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", spy_stage)] * 4)
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, [(1, "one")], [])
        ).count()
        == 1
    )
    assert (
        exists_by_stage == [[], [True], [False, True], [False, False, True]]
        and input_files[0].exists()
    )


def test_job_resumes_from_failed_stage_and_writes_sequences(
    spark, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("raise_error(text) IS NULL")

    input_dir = write_corpus_tables(
        spark, tmp_path, [(1, "one two"), (2, "one two"), (3, "three")], []
    )
    stages = corpus_pipeline.STAGES
    output_dir = tmp_path / "output"
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_into(spark, input_dir, str(output_dir))
    assert {path.name for path in output_dir.iterdir()} == {
        "quality_classifier",
        "exact_dedup",
    }

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    (sequence,) = corpus_pipeline.run_into(spark, input_dir, str(output_dir)).collect()
    assert sequence.lengths == [3, 2] and len(sequence.ids) == 4 * 5
    cleaned_df = spark.read.parquet(str(output_dir / "suffix_array_dedup"))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "one two"),
        (3, "three"),
    ]
