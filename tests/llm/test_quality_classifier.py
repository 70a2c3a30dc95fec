"""Test the attention model's gradients, held-out accuracy and attention weights."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tests.llm.support import (
    column,
    documents,
    prose,
    records,
    write_tables,
    random_words,
)
from tickstrata.literals import create_local_dataframe
from tickstrata.llm.attention import AttentionModel
from tickstrata.llm.passages import PASSAGE_WORDS, Bags, extract_passage_features
from tickstrata.llm.quality_classifier import fit_quality_model, score_quality
from tickstrata.llm.queries import quality_scores
from tickstrata.llm.tables import SCHEMAS, read_corpus

N_PASSAGES = 6


def make_document_text(doc_id):
    """Generate a document's text, corrupting one passage if its ID is odd."""
    passages = [
        random_words(N_PASSAGES * doc_id + n, PASSAGE_WORDS) for n in range(N_PASSAGES)
    ]
    if doc_id % 2:
        corrupt_index = doc_id // 2 % N_PASSAGES
        passages[corrupt_index] = [
            word.upper() + "$!" for word in passages[corrupt_index]
        ]
    return " ".join(word for passage in passages for word in passage)


def labels(spark, pairs):
    return create_local_dataframe(
        spark, [(*pair, None) for pair in pairs], SCHEMAS["labels"]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [make_document_text(doc_id) for doc_id in range(300)])


@pytest.fixture(scope="module")
def model(spark, corpus):
    invalid_labels = [(0, 1), (1, None), (None, 0), (2, 7), (10**6, 0)]
    return fit_quality_model(
        corpus, labels(spark, [(n, 1 - n % 2) for n in range(200)] + invalid_labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([0, 1, 4, 9]))
    targets = np.array([1.0, 0.0, 1.0])
    model = AttentionModel.fit(bags, targets[:0])
    model.weights["output"] += rng.normal(size=model.weights["output"].shape)

    def compute_loss(name, delta):
        perturbed_weights = {**model.weights, name: model.weights[name] + delta}
        scores = (
            AttentionModel(model.centre, model.scale, perturbed_weights)
            .forward(bags)
            .scores
        )
        return -np.log(np.where(targets == 1, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, targets).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = ["", " ", prose(1, 65), "a a\n", "", "é!", " " + prose(2, 200), ""]
    batch = extract_passage_features(pa.array(texts))
    per_text_features = [
        extract_passage_features(pa.array([text])).features for text in texts
    ]
    assert np.diff(batch.bounds).tolist() == [1, 1, 2, 1, 1, 1, 4, 1]
    assert np.array_equal(batch.features, np.vstack(per_text_features))


def test_attention_peaks_on_corrupted_passage_in_held_out_documents(corpus, model):
    held_out_rows = records(score_quality(corpus, model))[200:]
    assert [row["predicted"] for row in held_out_rows] == [1, 0] * 50
    for row in held_out_rows[1::2]:
        assert np.argmax(row["attention"]) == row["doc_id"] // 2 % N_PASSAGES
        assert sum(row["attention"]) == pytest.approx(1, abs=1e-5)


def test_handles_null_empty_duplicate_and_long_texts(spark, model):
    long_text = prose(1, 150_000)
    texts = [
        None,
        "",
        make_document_text(1),
        make_document_text(1),
        "x" * 10**6,
        long_text + f" {make_document_text(1)}" * 200,
    ]
    scores = column(
        score_quality(documents(spark, texts, [0, 1, 2, 2, 3, None]), model), "score"
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3] and scores[5] < 0.5


def test_empty_labels_yield_neutral_scores_and_retain_all_documents(spark, corpus):
    scores_df = score_quality(corpus, fit_quality_model(corpus, labels(spark, [])))
    assert scores_df.select("score", "predicted").distinct().collect() == [(0.5, 1)]


def test_training_sample_respects_size_limits(spark, corpus, monkeypatch):
    monkeypatch.setattr(AttentionModel, "fit", lambda bags, targets, seed: len(targets))
    labels_df = labels(spark, [(n, 1 - n % 2) for n in range(300)])
    assert fit_quality_model(corpus.union(corpus), labels_df, max_documents=40) == 40
    assert fit_quality_model(corpus, labels_df, max_passages=10 * N_PASSAGES + 1) == 10


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_dir, tmp_path):
    docs_df, labels_df = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = quality_scores(spark, data_dir)
    evaluation_df = scores_df.join(labels_df, "doc_id")
    is_correct = (col("predicted") == col("quality")).cast("int")
    assert evaluation_df.filter("held_out").agg(avg(is_correct)).first()[0] >= 0.98

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    input_dir = write_tables(
        tmp_path,
        documents=docs_df,
        labels=evaluation_df.select("doc_id", flipped_label.alias("quality")),
    )
    assert records(quality_scores(spark, input_dir)) == records(scores_df)
