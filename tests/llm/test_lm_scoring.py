import math
import random

import numpy as np
import pytest
from pyspark import TaskContext

from starloom.llm import queries, queries_sql
from starloom.llm.arrays import decompress_columns
from starloom.llm.bit_mixer import (
    BOUNDARY,
    CONTEXT_BYTES,
    ORDERS,
    BitMixer,
    Predictors,
    extract_ngrams,
)
from starloom.llm.count_tables import collect_count_table
from starloom.llm.lm_scoring import fit_context_mixer, score_texts
from starloom.llm.word_model import fit_word_model, score_words
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def build_code_length_scorer(text, mixer_train_size):
    """Build an n-gram code length scorer from one count table of the full text and a mixer trained on its prefix."""
    ngrams = extract_ngrams(text.encode())
    mixer = BitMixer()
    predictors = Predictors(ORDERS, np.zeros(2 << 18, np.float32))
    predictors.add(ngrams, np.ones(len(ngrams)))
    for batch in np.array_split(ngrams[:mixer_train_size], 50):
        mixer.learn(batch, predictors.evidence(batch, leave_out=True))
    return lambda query_ngrams: mixer.code_lengths(query_ngrams, predictors)


def test_word_model_matches_reference_sql_and_every_text_is_scored(
    spark, on_every_corpus
):
    def check(data_dir):
        scored_df = queries.language_model_scores(spark, data_dir)
        assert_matches_sql(
            scored_df.drop("score", "bits_per_byte"),
            data_dir,
            queries_sql.WORD_MODEL_SCORES,
        )
        assert all(
            -math.inf < row.score < 0 < row.bits_per_byte for row in scored_df.collect()
        )

    on_every_corpus(check)


@pytest.mark.parametrize("common_words", [0, 1, 100])
def test_word_scores_are_independent_of_common_word_limit(documents, common_words):
    model = fit_word_model(documents([(1, "a A b"), (2, None)]))
    scored_df = score_words(
        documents([(7, "b a new"), (7, "")]), model, common_words=common_words
    )
    assert_rows_equal(
        scored_df,
        [(7, 4, 3, math.log10(2 * 3 * 1 * 3 / 9**4)), (7, 1, 1, math.log10(3 / 9))],
    )


@pytest.mark.parametrize("history", [b" taro", b"\xff" * 5, b"QQQQQ"])
def test_next_byte_probabilities_sum_to_one(history):
    ngrams = np.concatenate(
        [extract_ngrams(history + bytes([byte])) for byte in range(256)]
    )
    assert np.sum(
        2
        ** -build_code_length_scorer(generate_text(random.Random(1), 2000), 5000)(
            ngrams
        )
    ) == pytest.approx(1, abs=1e-4)


def test_training_mixer_reduces_code_length_of_unseen_text():
    train_text, test_text = (
        generate_text(random.Random(seed), 4000) for seed in range(2)
    )
    baseline_bits, trained_bits = (
        build_code_length_scorer(train_text, size)(
            extract_ngrams(test_text.encode())
        ).mean()
        for size in (0, 10**6)
    )
    assert trained_bits < 0.98 * baseline_bits < 2


def test_held_out_text_has_fewer_bits_per_byte_than_noise_regardless_of_partitioning(
    documents,
):
    rng = random.Random(4)
    model = fit_context_mixer(
        documents((i, generate_text(rng, 200)) for i in range(60)), table_bits=18
    )
    text = generate_text(rng, 300)
    test_df = documents(
        enumerate(
            [text, "".join(rng.sample(text, len(text))), generate_text(rng, 300, "bb")]
        )
    )
    fluent, scrambled, foreign = sorted(score_texts(test_df, model).collect())
    assert (
        fluent.bits_per_byte < 2
        and min(scrambled.bits_per_byte, foreign.bits_per_byte) > 5
    )
    assert fluent.score == pytest.approx(
        -fluent.bits_per_byte * (len(text) + 1) * math.log10(2)
    )
    assert_rows_equal(
        score_texts(test_df.coalesce(1), model), [fluent, scrambled, foreign]
    )


def test_scores_are_independent_of_common_ngram_limit(documents):
    rng = random.Random(5)
    train_df = documents((i, generate_text(rng, 200)) for i in range(20))
    test_df = documents(
        (7, text) for text in [generate_text(rng, 300), *EDGE_CASE_TEXTS, None]
    )
    uncached_model, cached_model = (
        fit_context_mixer(train_df, shards=3, table_bits=16, common_grams=n)
        for n in (0, 3000)
    )
    assert (
        len(uncached_model.common_grams.values)
        == 0
        < len(cached_model.common_grams.values)
        <= 3000
    )
    assert_rows_equal(
        score_texts(test_df, uncached_model),
        score_texts(test_df, cached_model).collect(),
    )


def test_shard_count_scales_with_corpus_size_and_each_bit_is_counted_once(documents):
    text = " ".join(generate_text(random.Random(6), 30_000).split())
    small_model, large_model = (
        fit_context_mixer(documents(enumerate([text] * n)), table_bits=16)
        for n in (1, 9)
    )
    assert (small_model.shards, large_model.shards) == (1, 3)
    sharded_total = sum(
        decompress_columns(row.counts, np.float32).sum(dtype=float)
        for row in large_model.tables.collect()
    )
    assert sharded_total + large_model.short.values.sum(dtype=float) == 9 * (
        len(text) + 1
    ) * 8 * len(ORDERS)


def test_mixer_learns_from_text_boundaries(documents):
    # These texts are so short that every n-gram contains a start or end marker.
    model = fit_context_mixer(
        documents(enumerate(["ta", "ro", "mi", ""] * 5)), shards=3, table_bits=16
    )
    ngrams = extract_ngrams(BOUNDARY * CONTEXT_BYTES + b"ta" + BOUNDARY)
    predictors = Predictors(ORDERS, np.zeros(2 << 16))
    predictors.add(ngrams, np.ones(len(ngrams)))
    assert (
        model.mixer.code_lengths(ngrams, predictors)[-1]
        < BitMixer().code_lengths(ngrams, predictors)[-1]
    )


def test_model_is_independent_of_training_document_ids_and_order(documents):
    rng = random.Random(7)
    texts = [generate_text(rng, 2000) for _ in range(60)]
    model, reversed_model = (
        fit_context_mixer(documents(enumerate(corpus)), table_bits=16)
        for corpus in (texts, texts[::-1])
    )
    test_df = documents([(1, generate_text(rng, 300))])
    assert (
        score_texts(test_df, model).collect()
        == score_texts(test_df, reversed_model).collect()
    )


def test_untrained_model_scores_eight_bits_per_byte(documents):
    scored_df = score_texts(
        documents([(1, "taro mi"), (2, None)]),
        fit_context_mixer(documents([]), table_bits=16),
    )
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx([8, 8])


def test_count_table_is_exact_after_task_retries(spark):
    def count_and_fail_once(batches, table):
        for batch in batches:
            np.add.at(table, batch["id"].to_numpy() * 7 % len(table), 300)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    counts = collect_count_table(
        spark.range(500_000, numPartitions=3), count_and_fail_once, 300_001
    )
    assert np.array_equal(counts, 300 * np.bincount(np.arange(500_000) * 7 % 300_001))
