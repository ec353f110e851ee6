import random

import numpy as np
import pytest

from starloom.llm import gru, queries
from starloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    language_spans,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text


@pytest.fixture(scope="module")
def model(spark, odd_corpus):
    return fit_language_model(
        queries.read(spark, odd_corpus), sample_windows=900, steps=60
    )


def test_predicts_language_of_held_out_documents(spark, larger_dir):
    predictions = (
        queries.languages(spark, larger_dir)
        .join(queries.read(spark, larger_dir), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 4, rng))
    )
    windows = np.array([[1, 2, 3, 1, 7], [2, 9, gru.PAD, gru.PAD, gru.PAD]], np.uint8)
    labels = np.array([0, 2])
    _, gradients = gru.loss_and_gradient(network, windows, labels)
    for name, weights, gradient in zip(network._fields, network, gradients):
        step = 1e-6 * rng.standard_normal(weights.shape)
        perturbed_networks = (
            network._replace(**{name: weights + delta}) for delta in (step, -step)
        )
        loss_plus, loss_minus = (
            gru.loss_and_gradient(net, windows, labels)[0] for net in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_long_mixed_text_gets_majority_language_and_per_span_labels(documents, model):
    prefix = generate_text(random.Random(1), 3000, "aa")
    body = generate_text(random.Random(2), 9000, "cc")
    docs_df = documents([(1, prefix + body), (2, None)])
    assert (
        0.7
        < identify_languages(docs_df, model).filter("lang_pred = 'cc'").first().score
        < 0.9
    )
    spans = language_spans(docs_df, model).collect()
    assert [span.start for span in spans] == [0, *(span.end for span in spans[:-1])]
    assert spans[-1].end == len((prefix + body).encode())
    correct_spans = [
        span
        for span in spans
        if span.lang_pred == ("aa" if span.start + span.end < 2 * len(prefix) else "cc")
    ]
    assert sum(span.end - span.start for span in correct_spans) > 0.98 * spans[-1].end


def test_only_texts_without_letters_are_undetermined(documents, model):
    predictions = sorted(
        identify_languages(documents(enumerate(EDGE_CASE_TEXTS)), model).collect()
    )
    for text, row in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        assert (
            row.lang_pred in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else row[1:] == ("und", 0)
        )


def test_untrained_model_predicts_undetermined(spark, documents, empty_corpus):
    untrained = fit_language_model(queries.read(spark, empty_corpus))
    assert_rows_equal(
        identify_languages(documents([(None, "taro")] * 2), untrained),
        [(None, "und", 0.0)] * 2,
    )
    assert queries.languages(spark, empty_corpus).collect() == []
