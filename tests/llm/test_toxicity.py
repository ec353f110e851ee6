import pickle
import random
import string
import tracemalloc

import numpy as np
import pytest

from starloom.llm import narrow_joins, queries, sparse_logistic, toxicity
from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.sparse_logistic import SparseRows, fit_logistic, sigmoid
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    make_edge_case_tables,
    generate_text,
    write_corpus,
)


def test_predicts_held_out_labels_without_leakage(spark, odd_corpus, tmp_path):
    scored_rows = queries.toxicity_scores(spark, odd_corpus).collect()
    tables = make_edge_case_tables()
    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    assert len(scored_rows) == len(tables["documents"]) and len(held_out_ids) > 20
    assert {row.doc_id for row in scored_rows if row.predicted} == set(
        range(-3, 157, 5)
    )
    altered_labels = [
        row | {"toxic": 1} if row.get("doc_id") in held_out_ids else row
        for row in tables["labels"]
    ]
    assert_rows_equal(
        queries.toxicity_scores(
            spark, write_corpus(tmp_path, **tables | {"labels": altered_labels})
        ),
        scored_rows,
    )


def test_held_out_accuracy_on_sample_data(spark, larger_dir):
    labels = dict(fetch_sql_rows(larger_dir, "SELECT doc_id, toxic FROM labels"))
    scored_rows = (
        queries.toxicity_scores(spark, larger_dir).filter("held_out").collect()
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scored_rows
                if row.doc_id in labels
            ]
        )
        > 0.93
    )


def test_drops_long_text_with_toxic_suffix_and_keeps_clean_long_text(
    spark, odd_corpus, documents
):
    long_text = generate_text(random.Random(9), 100_000)
    docs = documents(
        enumerate(
            [
                f"{long_text} {' '.join(TOXIC_WORDS).upper()}",
                long_text,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    non_toxic_df = toxicity.drop_toxic(docs, queries.toxicity_model(spark, odd_corpus))
    assert_rows_equal(non_toxic_df, enumerate([long_text, *EDGE_CASE_TEXTS], start=1))


def fit_model(spark, scratch, examples):
    """Fit a toxicity model on (text, label) pairs."""
    rows = [(index, *example) for index, example in enumerate(examples)]
    train_df = spark.createDataFrame(
        rows, "doc_id long, text string, toxic int"
    ).coalesce(2)
    return toxicity.fit_toxicity_model(
        toxicity.labelled_texts(train_df, train_df, scratch)
    )


def generate_random_words(rng, count):
    """Generate synthetic words from random letters, so that they share almost no n-grams."""
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def test_selects_all_predictive_ngrams_as_features(spark, scratch):
    rng = random.Random(1)
    passage = " ".join(generate_random_words(rng, 1000))
    examples = [
        (f"{passage * is_toxic} {generate_text(rng, 5000)}", is_toxic)
        for is_toxic in [0, 1] * 12
    ]
    assert len(fit_model(spark, scratch, examples).weights) > 4.8 * len(passage)


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("changed_words", [0, 15])
def test_duplicated_long_training_text_does_not_mask_toxic_words(
    spark, documents, scratch, label, changed_words
):
    rng = random.Random(2)
    labels = [int(index % 4 == 0) for index in range(400)]
    texts = [
        f"{generate_text(rng, 60)} {rng.choice(TOXIC_WORDS) * is_toxic}"
        for is_toxic in labels
    ]
    original = generate_random_words(rng, 1500)
    duplicates = []
    for _ in range(300):
        replacements = dict(
            zip(
                rng.sample(range(len(original)), changed_words),
                generate_random_words(rng, changed_words),
            )
        )
        duplicates.append(
            (
                " ".join(
                    replacements.get(position, word)
                    for position, word in enumerate(original)
                ),
                label,
            )
        )
    model = fit_model(spark, scratch, [*zip(texts[:300], labels), *duplicates])
    assert_rows_equal(
        toxicity.score_toxicity(documents(enumerate(texts[300:])), model).drop("score"),
        enumerate(labels[300:]),
    )
    assert len(model.weights) < 1000


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in this process."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_dense_feature_table_is_not_collected_or_sent_to_tasks(spark, odd_corpus):
    model, peak_bytes = measure_peak_memory(
        lambda: queries.toxicity_model(spark, odd_corpus)
    )
    assert peak_bytes < 2 * toxicity.NUM_SLOTS
    assert len(model.weights) > 0 and len(pickle.dumps(model)) < 1000 + 16 * len(
        model.weights
    )


def test_label_join_result_is_unchanged_above_broadcast_threshold(
    spark, odd_corpus, scratch, monkeypatch, like_a_cluster
):
    args = (
        queries.read(spark, odd_corpus),
        queries.read(spark, odd_corpus, "labels"),
        scratch,
    )
    expected = toxicity.labelled_texts(*args).collect()
    monkeypatch.setattr(narrow_joins, "MAX_BROADCAST_ROWS", 10)
    assert_rows_equal(toxicity.labelled_texts(*args), expected)


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(
    spark, documents, scratch, label
):
    docs = documents([(1, "taro mi"), (2, None)])
    labels_df = spark.createDataFrame(
        [(1, label), (2, label)], "doc_id long, toxic int"
    )
    model = toxicity.fit_toxicity_model(
        toxicity.labelled_texts(docs, labels_df, scratch)
    )
    assert_rows_equal(
        toxicity.score_toxicity(docs, model).drop("score"), [(1, label), (2, label)]
    )


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert queries.toxicity_scores(spark, empty_corpus).collect() == []


def test_sparse_fit_converges_to_dense_optimum():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 6)) * (rng.random((300, 6)) < 0.3)
    scales = np.arange(1.0, 7)
    labels = rng.random(300) < sigmoid(4 * dense[:, 0] - 1)
    rows = SparseRows(
        dense.nonzero()[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )
    weights, bias = fit_logistic(rows, scales, labels, 2.0)
    residuals = sigmoid(dense * scales @ weights + bias) - labels
    assert np.abs(residuals @ (dense * scales) + 2 * weights).max() < 0.2


def test_blockwise_fit_limits_memory_and_matches_single_block_fit(monkeypatch):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([0, 100_000, *rng.choice([0, 300, 1200], 2000), 0])
    rows = SparseRows(
        rng.integers(50, size=offsets[-1], dtype=np.int32),
        rng.random(offsets[-1]) / 100,
        offsets,
    )
    fit_args = rows, np.ones(50), rng.random(len(offsets) - 1) < 0.3, 2.0
    (weights, bias), peak_bytes = measure_peak_memory(lambda: fit_logistic(*fit_args))
    assert peak_bytes < rows.values.nbytes / 3
    monkeypatch.setattr(sparse_logistic, "ENTRIES_AT_ONCE", len(rows.values))
    expected_weights, expected_bias = fit_logistic(*fit_args)
    assert (weights.tolist(), bias) == (expected_weights.tolist(), expected_bias)
