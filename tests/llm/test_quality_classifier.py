from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, xxhash64

from cabstand.llm import queries
from cabstand.llm.ordinal import SparseRows, fit_ordinal
from cabstand.llm.quality_classifier import (
    drop_low_grades,
    fit_quality_model,
    grade_documents,
    model_to_table,
    model_from_table,
    extract_text_features,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_graded_text(doc_id: int) -> str:
    """Generate synthetic junk, prose with a made-up toxic word, or clean prose, depending on ``doc_id % 3``."""
    text = generate_text(doc_id, 60 + doc_id % 50)
    return [text.replace(" ", "### "), f"{text} blorg{doc_id} blorgish", text][
        doc_id % 3
    ]


def test_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(6_000, 3))
    latent = values @ [2, -1, 0] + rng.logistic(size=len(values))
    ratings = np.array([1, 2, 4, 5])[np.searchsorted([-2, 0, 1.5], latent)]
    features = SparseRows(len(values), *np.nonzero(values), values.ravel())
    model = fit_ordinal(features, ratings, 3)
    assert model.weights == pytest.approx([2, -1, 0], abs=0.12)
    assert model.thresholds == pytest.approx([-2, 0, 1.5], abs=0.12)
    predicted_grades, tail_probs = model.predict(features, 3)
    assert (predicted_grades.mean(), tail_probs.mean()) == pytest.approx(
        (ratings.mean(), (ratings >= 3).mean()), abs=0.02
    )
    assert (
        model.predict(features, 1)[1].min() == 1
        and model.predict(features, 6)[1].max() == 0
    )


def test_grades_unseen_documents_and_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark,
        [
            *((doc_id, generate_graded_text(doc_id)) for doc_id in range(600)),
            *make_edge_case_documents(),
        ],
    )
    ratings = [
        *((doc_id, doc_id % 3) for doc_id in range(450)),
        (0, 2),
        (None, 1),
        (5, None),
        (903, 2),
        (7_000, 0),
    ]
    model = fit_quality_model(
        docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA), max_examples=300
    )
    grades_df = grade_documents(docs_df, model, min_grade=2)
    actual = collect_sorted_rows(grades_df)
    assert len(actual) == docs_df.count() and all(
        0 <= grade <= 2 and 0 <= tail_prob <= 1 for _, grade, tail_prob, _ in actual
    )
    unseen_predictions = [
        (round(grade), is_kept)
        for doc_id, grade, _, is_kept in actual
        if doc_id in range(450, 600)
    ]
    assert unseen_predictions == [(0, False), (1, False), (2, True)] * 50
    filtered_df = drop_low_grades(docs_df, model, min_grade=2)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == collect_sorted_rows(grades_df.filter("kept"), "doc_id")


def test_no_ratings_keeps_all_rows_and_single_grade_predicts_constant(spark):
    docs_df = create_documents_df(spark, [(1, "text"), (2, None)])
    empty_df = create_documents_df(spark, [])
    ratings_df = spark.createDataFrame([(2, 2)], RATINGS_SCHEMA)
    assert (
        fit_quality_model(docs_df, ratings_df.limit(0)) is None
        and fit_quality_model(empty_df, ratings_df) is None
    )
    assert collect_sorted_rows(grade_documents(docs_df, None, 2)) == [
        (1, None, None, True),
        (2, None, None, True),
    ]
    model = fit_quality_model(docs_df, ratings_df)
    assert collect_sorted_rows(grade_documents(docs_df, model, 2)) == [
        (1, 2.0, 1.0, True),
        (2, 2.0, 1.0, True),
    ]
    assert grade_documents(empty_df, model, 2).count() == 0


def test_training_sample_is_truncated_at_max_feature_entries(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_graded_text(doc_id)) for doc_id in range(90)]
    )
    ratings_df = docs_df.selectExpr("doc_id", "doc_id % 3 AS grade")
    sample_texts = [row.text for row in docs_df.orderBy(xxhash64("doc_id")).take(30)]
    bounded_model = fit_quality_model(
        docs_df,
        ratings_df,
        max_entries=len(extract_text_features(pa.array(sample_texts)).rows),
    )
    assert np.array_equal(
        bounded_model.weights,
        fit_quality_model(docs_df, ratings_df, max_examples=30).weights,
    )
    assert len(fit_quality_model(docs_df, ratings_df, max_entries=1).grades) == 1


@pytest.mark.parametrize("grade", ["doc_id % 3", "2", "CAST(NULL AS INT)"])
def test_model_round_trips_through_parquet(spark, tmp_path, grade):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_graded_text(doc_id)) for doc_id in range(60)]
    )
    model = fit_quality_model(
        docs_df, docs_df.selectExpr("doc_id", f"{grade} AS grade")
    )
    model_to_table(spark, model).write.parquet(str(tmp_path / "model"))
    loaded_model = model_from_table(spark.read.parquet(str(tmp_path / "model")))
    assert collect_sorted_rows(
        grade_documents(docs_df, loaded_model, 2)
    ) == collect_sorted_rows(grade_documents(docs_df, model, 2))


def compute_retention_rates(
    spark, data_dir: str, work_dir, train_filter: str
) -> dict[str, float]:
    """Train on the labels matching ``train_filter`` and return the retention rate per category on the held-out rest."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.filter(train_filter).write.parquet(str(work_dir / "labels.parquet"))
    (work_dir / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    held_out_df = queries.quality_classifier(spark, str(work_dir)).join(
        labels_df.filter(f"NOT ({train_filter})"), "doc_id"
    )
    category = expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    return dict(
        collect_sorted_rows(
            held_out_df.groupBy(category).agg(avg(col("kept").cast("int")))
        )
    )


def test_query_is_accurate_on_held_out_labels(spark, large_dir, tmp_path):
    retention = compute_retention_rates(spark, large_dir, tmp_path, "doc_id % 4 > 0")
    assert (
        retention["clean"] > 0.98
        and retention["junk"] < 0.03
        and retention["toxic"] < 0.1
    )


def test_query_filters_most_toxic_documents_with_small_training_set(
    spark, large_dir, tmp_path
):
    retention = compute_retention_rates(spark, large_dir, tmp_path, "doc_id % 10 = 0")
    assert (
        retention["clean"] > 0.97
        and retention["junk"] < 0.03
        and retention["toxic"] < 0.4
    )
