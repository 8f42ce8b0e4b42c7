from dataclasses import replace

import numpy as np
import pytest

from reelscore.llm.columns import to_utf8
from reelscore.llm.hashing import CHUNK_SIZE, char_ngram_buckets
from reelscore.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_language,
    inverse_document_frequencies,
)
from reelscore.llm.queries import document_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import make_df, read_records

# Synthetic languages whose alphabets differ by a few letters.
ALPHABETS = {"aa": "abcdefghij", "bb": "abcdefghkl", "cc": "abcdefghжя"}


def corpus(spark, doc_ids: range, num_words: int):
    languages = list(ALPHABETS)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (
                i,
                generate_text(i, num_words, ALPHABETS[languages[i % 3]]),
                languages[i % 3],
                None,
            )
            for i in doc_ids
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(corpus(spark, range(150), 30))


def test_predicts_language_of_unseen_texts(spark, model):
    assert (
        identify_language(corpus(spark, range(150, 300), 30), model)
        .filter("lang_pred != lang")
        .isEmpty()
    )


def test_scores_are_calibrated_on_ambiguous_texts(spark):
    model = fit_language_model(corpus(spark, range(3000), 1))
    predictions_df = identify_language(corpus(spark, range(3000, 6000), 1), model)
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(score)"
    ).first()
    assert (
        accuracy < 0.9
        and confidence == pytest.approx(accuracy, abs=0.05)
        and model.temperature != 1
    )


def test_l1_penalty_increases_sparsity(spark, model):
    sparse_model = fit_language_model(
        corpus(spark, range(150), 30), replace(LanguageSettings(), l1=0.5)
    )
    assert 1 < len(sparse_model.weights) < len(model.weights) / 5


def test_document_frequencies_count_each_text_once(spark):
    idf = inverse_document_frequencies(
        documents(spark, ["aaaa", "ab", "c", None]).select(to_utf8("text")), 16
    )
    (bucket,) = next(char_ngram_buckets("a", range(1, 2), 16))
    assert idf[bucket] == pytest.approx(1 + np.log(5 / 3))


def test_preserves_ngrams_across_chunk_boundaries():
    length = 2 * CHUNK_SIZE + 1
    assert (
        sum(map(len, char_ngram_buckets("x" * length, range(1, 4), 8)))
        == 3 * length - 3
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_doc_id(
        identify_language(documents(spark, [None, "", "12 ½ 😀 _", "ж"]), model),
        "lang_pred",
        "score",
    )
    assert [predictions[doc_id] for doc_id in range(3)] == [
        ("und", 0.0)
    ] * 3 and predictions[3][0] == "cc"


def test_fit_and_predict_handle_edge_case_rows(odd_docs):
    predictions_df = identify_language(odd_docs, fit_language_model(odd_docs))
    assert predictions_df.columns == odd_docs.columns
    assert (
        predictions_df.filter(
            "score BETWEEN 0 AND 1 AND lang_pred IN ('en', 'de', 'und')"
        ).count()
        == odd_docs.count()
    )


def test_empty_training_set_predicts_undetermined(no_docs, odd_docs):
    model = fit_language_model(no_docs)
    assert identify_language(no_docs, model).isEmpty()
    assert set(
        collect_by_doc_id(identify_language(odd_docs, model), "lang_pred").values()
    ) == {"und"}


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    predictions = collect_by_doc_id(
        document_languages(spark, corpus_dir), "held_out", "lang_pred"
    )
    held_out = [
        row
        for row in read_records(corpus_dir, "documents")
        if predictions[row["doc_id"]][0]
    ]
    assert (
        np.mean([predictions[row["doc_id"]][1] == row["lang"] for row in held_out])
        > 0.99
    )
