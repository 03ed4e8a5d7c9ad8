"""Test language identification: held-out accuracy and the kernel matrix against n-gram set intersections."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm.language import (
    fit_language_model,
    filter_by_language_score,
    predict_language,
    presence_matrices,
)
from skytally.llm.queries import document_languages
from skytally.llm.tables import read_corpus_table
from tests.llm.support import (
    collect_multiset,
    documents,
    generate_text,
    records,
    with_edge_case_rows,
    write_corpus,
)

LANGUAGES = ["aa", "aa", "bb", "cc"]


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_presence_matrix_yields_blended_spectrum_kernel():
    texts = ["Abracadabra", "cadabra ÜBER", "x" * 70_000 + " über"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 1 - n)}
        for text in padded
    ]
    presence = next(presence_matrices(pa.array(texts), 3)).astype(int)
    assert (presence @ presence.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_held_out_accuracy_on_sample(spark, sample):
    predictions_df = document_languages(spark, sample).join(
        read_corpus_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                row["lang"] == row["lang_pred"]
                for row in records(predictions_df.filter("held_out"))
            ]
        )
        >= 0.99
    )


def test_training_ignores_held_out_labels_and_prediction_uses_full_text(
    spark, tmp_path
):
    true_labels = {doc_id: LANGUAGES[doc_id % 4] for doc_id in range(100, 300)}
    rows = [
        (n, generate_text(n, 5 + n % 40, lang), "wrong" if is_held_out(n) else lang)
        for n, lang in true_labels.items()
    ]
    rows += with_edge_case_rows(["1 " * 100_000 + generate_text(0, 30, "cc")])
    actual = records(
        document_languages(spark, write_corpus(tmp_path, documents=documents(rows)))
    )
    assert len(actual) == len(rows)
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in actual
    )
    predicted = {row["doc_id"]: row["lang_pred"] for row in actual}
    assert (
        predicted.items()
        >= (true_labels | {0: "cc", 1: "und", 2: "und", 3: "und", 4: "und"}).items()
    )


def test_model_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark,
):
    rows = [
        (n, generate_text(n, 6, LANGUAGES[n % 4]), LANGUAGES[n % 4]) for n in range(24)
    ]
    model = fit_language_model(spark.createDataFrame(documents(rows * 2)), ridge=0.5)
    presence = next(presence_matrices(pa.array([text for _, text, _ in rows]), 4))
    features = presence / np.sqrt(presence.sum(axis=1, keepdims=True))
    kernel = features @ features.T
    targets = [[lang == label for label in model.languages] for *_, lang in rows]
    expected = kernel @ np.linalg.solve(kernel + 0.5 * np.eye(24), targets)
    assert features[:, model.slots] @ model.weights == pytest.approx(expected, abs=1e-4)

    mixed_text = " ".join(generate_text(0, 20, lang) for lang in model.languages)
    docs = spark.createDataFrame(
        documents([*rows, (None, mixed_text), (1, None), (2, ""), (3, "12 !")])
    )
    assert collect_multiset(
        filter_by_language_score(docs, model, min_score=0.6)
    ) == collect_multiset(spark.createDataFrame(documents(rows)))


def test_model_without_labels_predicts_undetermined_and_keeps_docs_with_text(spark):
    docs = spark.createDataFrame(documents([(1, "text"), (2, None, "aa")]))
    model = fit_language_model(docs)
    assert collect_multiset(
        docs.select(predict_language(spark, model, F.col("text")).alias("p")), "p.*"
    ) == {("und", 0.0): 2}
    assert collect_multiset(filter_by_language_score(docs, model), "doc_id") == {
        (1,): 1
    }


def test_rejects_more_labels_than_max_languages(spark):
    docs = spark.createDataFrame(
        documents([(n, generate_text(n, 20), f"label {n}") for n in range(4)])
    )
    with pytest.raises(ValueError, match="more than 3 values"):
        fit_language_model(docs, max_languages=3)
