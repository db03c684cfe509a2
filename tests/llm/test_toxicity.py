"""Toxicity classifier tests. The toxic terms are synthetic nonsense words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staylens.llm import convnet
from staylens.llm.convnet import TrainingConfig, compute_gradients, hash_tokens
from staylens.llm.queries import read_corpus_table, toxicity_scores
from staylens.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    classify_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_collisions_resolved,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import make_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grelk", "snorvish", "quöbble"]


def pad_with_prose(rng, phrase):
    return f"{random_text(rng, rng.randint(0, 60))} {phrase} {random_text(rng, rng.randint(0, 60))}"


def make_labeled_examples(count, seed=0):
    rng = random.Random(seed)
    labels = np.arange(count) % 4 == 0
    return [
        pad_with_prose(rng, rng.choice(INSULTS) * int(label)) for label in labels
    ], labels.astype(int)


@pytest.fixture(scope="module")
def net(spark):
    texts, labels = make_labeled_examples(400)
    labels = make_dataframe(
        spark, [*enumerate(labels.tolist()), (400, None), (999, 1)], LABEL_SCHEMA
    )
    return fit_toxicity_model(documents(spark, [*texts, "unlabelled"]), labels)


def test_gradients_match_finite_differences():
    texts, labels = make_labeled_examples(12)
    net = TrainingConfig(steps=0).fit(pa.array(texts), labels)
    net.weights[0], net.filter_bias[:] = 0.1, 0.2
    # Add noise to break ties: the loss is not differentiable where two distinct windows tie,
    # as windows of non-toxic words do at initialization.
    net.embeddings += np.random.default_rng(0).normal(0, 0.3, net.embeddings.shape)
    buckets, bounds = hash_tokens(pa.array(texts))
    batch = net.pad(net.rows_of(buckets), bounds)
    dense_grads, row_indices, row_grads = compute_gradients(net, *batch, labels)
    embedding_grads = np.zeros_like(net.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss():
        margins = net.margins(net.pool(*batch)[0]).astype(float)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    parameters = [*net.filters, net.filter_bias, net.weights, net.bias, net.embeddings]
    for parameter, grad in zip(
        parameters, [*dense_grads, embedding_grads], strict=True
    ):
        index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        parameter[index] += 5e-4
        loss_plus = compute_loss()
        parameter[index] -= 1e-3
        assert (loss_plus - compute_loss()) / 1e-3 == pytest.approx(
            grad[index], rel=0.1
        )
        parameter[index] += 5e-4


def test_wider_filters_learn_word_order():
    rng = random.Random(1)
    labels = np.arange(1500) % 2
    texts = pa.array(
        [pad_with_prose(rng, "you grelk" if label else "grelk you") for label in labels]
    )
    net = TrainingConfig().fit(texts[:1200], labels[:1200])
    assert np.mean((net.score(texts[1200:]) > 0.5) == labels[1200:]) > 0.95


def test_scores_are_independent_of_batching_and_chunk_size(net, monkeypatch):
    texts = pa.array([*make_labeled_examples(30, seed=2)[0], "", None, "grelk"])
    unbatched_scores = np.concatenate(
        [net.score(texts[n : n + 1]) for n in range(len(texts))]
    )
    monkeypatch.setattr(convnet, "WORDS_PER_STEP", 7)
    assert net.score(texts) == pytest.approx(unbatched_scores, abs=1e-5)


def test_classifies_untruncated_edge_case_texts_with_per_language_thresholds(
    spark, net
):
    long_text = random_text(random.Random(3), 250_000)
    texts = [
        "grelk",
        f"{long_text} snorvish",
        "“QUÖBBLE”!",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_colliding_columns(
        documents(spark, texts, langs=["de", "en", None]), "score", "rejected"
    )
    thresholds = make_dataframe(spark, [("de", 1.5)], "lang string, threshold double")
    rows = sorted(classify_toxicity(docs, net, thresholds).collect())
    assert [row.threshold for row in rows[:3]] == [1.5, 0.3, 0.3]
    assert [row.doc_id for row in rows if row.score >= 0.3] == [0, 1, 2]
    assert [row.doc_id for row in rows if row.rejected] == [1, 2]
    assert rows[4].score == rows[5].score and all(0 <= row.score <= 1 for row in rows)
    assert_collisions_resolved(rows, "score", "rejected")


def test_thresholds_are_calibrated_per_language(spark):
    class StubModel:
        def score(self, texts):
            return np.array(texts.to_pylist(), float)

    scores = ["0.555", "0.015", "0.1", "0.1", "0.9", "0.105", "0.9", "0.9"] * 150
    docs = documents(spark, scores, langs=["harsh", "mild", "plain", None])
    labels = make_dataframe(
        spark, [(n, n // 4 % 2) for n in range(len(scores))], LABEL_SCHEMA
    )
    thresholds = calibrate_thresholds(docs, labels, StubModel())
    assert dict(thresholds.collect()) == {"harsh": 0.56, "mild": 0.1, "plain": 0.3}
    assert calibrate_thresholds(docs, labels, StubModel(), min_rows=100).isEmpty()


def test_training_sample_respects_row_and_byte_limits(spark):
    sample_sizes = []

    class SpyConfig(TrainingConfig):
        def fit(self, texts, labels):
            sample_sizes.append(
                (len(texts), sum(len(text.encode()) for text in texts.to_pylist()))
            )
            return super().fit(texts, labels)

    texts, labels = make_labeled_examples(400)
    docs, labels = documents(spark, texts), make_dataframe(
        spark, [*enumerate(labels.tolist())], LABEL_SCHEMA
    )
    fit_toxicity_model(docs, labels, max_rows_per_class=20, training=SpyConfig(steps=1))
    fit_toxicity_model(docs, labels, max_bytes=9000, training=SpyConfig(steps=1))
    assert sample_sizes[0][0] == 40 and 8000 < sample_sizes[1][1] <= 9000


def test_untrained_model_rejects_nothing_and_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    empty_labels = make_dataframe(spark, [], LABEL_SCHEMA)
    net = fit_toxicity_model(empty_docs, empty_labels)
    thresholds = calibrate_thresholds(empty_docs, empty_labels, net)
    assert classify_toxicity(empty_docs, net, thresholds).collect() == []
    assert (
        not classify_toxicity(documents(spark, ["grelk"]), net, thresholds)
        .first()
        .rejected
    )


def test_held_out_predictions_match_labels(spark, data_root):
    labels = read_corpus_table(spark, f"{data_root}/sf0.1", "labels")
    held_out_df = (
        toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(held_out_df.select("toxic", "predicted").collect())
    # Allow for label noise: about 5% of texts labeled toxic contain no insult for a model to detect.
    assert confusion_matrix[1, 1] > 7 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
