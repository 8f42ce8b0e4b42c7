import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelscore.llm.quality import (
    QualitySettings,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from reelscore.llm.queries import quality_scores
from reelscore.llm.training import collect_labelled_sample
from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support import make_df, read_records

FAST_SETTINGS = QualitySettings(steps=1500)
LABELS_SCHEMA = "doc_id bigint, quality int"


def made_up_text(number: int) -> str:
    """Generate clean text for even numbers and low-quality text (all caps or repeated words) for odd numbers."""
    words = generate_text(number, 40).split()
    if number % 2 == 0:
        return " ".join(words)
    return (
        "!! ".join(words).upper()
        if number % 4 == 1
        else " ".join(word for word in words[:8] for _ in range(5))
    )


@pytest.fixture(scope="module")
def examples(spark):
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]
    )
    return documents(spark, map(made_up_text, range(200))), labels


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, FAST_SETTINGS)


def test_classifies_held_out_texts(examples, model):
    predicted = collect_by_doc_id(score_quality(examples[0], model), "predicted")
    assert all(predicted[doc_id] == 1 - doc_id % 2 for doc_id in range(120, 200))


def test_model_is_independent_of_partitioning(examples, model):
    refit_model = fit_quality_model(
        *(df.repartition(5) for df in examples), FAST_SETTINGS
    )
    assert np.array_equal(model.embeddings, refit_model.embeddings)


def test_long_text_is_scored_without_truncation(spark, model):
    clean_text = generate_text(1000, 60_000)
    scores = collect_by_doc_id(
        score_quality(
            documents(spark, [clean_text, f"{clean_text} {made_up_text(1) * 6000}"]),
            model,
        ),
        "score",
    )
    assert scores[0] > 0.7 and scores[1] < 0.3


def test_scores_all_edge_case_rows(odd_docs, model):
    scored_df = score_quality(odd_docs, model)
    assert (
        scored_df.columns == odd_docs.columns
        and scored_df.filter("score BETWEEN 0 AND 1").count() == odd_docs.count()
    )
    scores = collect_by_doc_id(scored_df, "score")
    assert scores[1] == scores[2] == scores[3]
    filtered_df = drop_low_quality(odd_docs, model)
    assert (
        filtered_df.filter("score = 'mine'").count()
        == scored_df.filter("predicted = 1").count()
    )


def test_ignores_invalid_and_duplicate_labels(spark, odd_docs):
    clean_labels = [(1, 1), (4, 1), (5, 0)]
    noisy_labels = [*clean_labels, (4, 1), (None, 0), (2, None), (3, 7), (999, 0)]
    models = [
        fit_quality_model(odd_docs, make_df(spark, LABELS_SCHEMA, rows), FAST_SETTINGS)
        for rows in (clean_labels, noisy_labels)
    ]
    assert np.array_equal(models[0].embeddings, models[1].embeddings)


def test_empty_training_set_gives_neutral_scores(spark, no_docs, odd_docs):
    model = fit_quality_model(no_docs, make_df(spark, LABELS_SCHEMA, []))
    assert score_quality(no_docs, model).isEmpty()
    assert set(collect_by_doc_id(score_quality(odd_docs, model), "score").values()) == {
        0.5
    }


def test_labelled_sample_respects_size_limits_and_balances_classes(spark):
    texts = spark.range(1000).select("id", lit("x" * 10))
    labels = spark.range(1000).selectExpr("id", "id < 30")
    assert len(collect_labelled_sample(texts, labels, max_rows=50, max_bytes=205)) == 20
    balanced = collect_labelled_sample(
        texts, labels, max_rows=50, max_bytes=10_000, balanced=True
    )
    assert len(balanced) == 50 and sum(label for _, label in balanced) >= 15


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    predictions = collect_by_doc_id(
        quality_scores(spark, corpus_dir), "held_out", "predicted"
    )
    held_out_labels = [
        row
        for row in read_records(corpus_dir, "labels")
        if predictions[row["doc_id"]][0]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]][1] == row["quality"] for row in held_out_labels]
        )
        > 0.97
    )
