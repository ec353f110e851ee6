import random

import numpy as np
import pytest

from starloom.llm import queries, queries_sql
from starloom.llm.quality import Stage, apply_cascade, order_rules, plan_cascade
from starloom.llm.quality_rules import RULES, TextMetrics
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.llm.corpus import words

WORDS = words(random.Random(1), 120)
# Synthetic low-quality text, one sample per rule.
LOW_QUALITY_SAMPLES = {
    "too_short": WORDS[:19],
    "repeated_passages": WORDS + WORDS[:30],
    "many_symbols": [word + "##" for word in WORDS],
    "odd_word_length": [word * 9 for word in WORDS],
    "repeated_lines": WORDS + ["\nmenu"] * 7,
    "few_letters": [*WORDS, *map(str, range(100))],
    "stutter": [word for word in WORDS for _ in range(2)],
    "one_word_dominates": [token for word in WORDS for token in (word, "buy")],
}


def test_counts_match_sql_and_verdicts_match_full_rule_evaluation(
    spark, on_every_corpus
):
    def check(data_dir):
        verdicts_df = queries.quality_verdicts(spark, data_dir)
        assert_matches_sql(
            verdicts_df.drop("kept"), data_dir, queries_sql.QUALITY_COUNTS
        )
        rows = fetch_sql_rows(
            data_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
        )
        doc_metrics = [(doc_id, TextMetrics(text.encode())) for doc_id, text in rows]
        expected = [
            (doc_id, not any(rule(metrics) for rule in RULES.values()), False)
            for doc_id, metrics in doc_metrics
        ]
        assert_rows_equal(
            verdicts_df.selectExpr("doc_id", "kept", "kept AND base_failed"), expected
        )

    on_every_corpus(check)


@pytest.mark.parametrize("name", RULES)
def test_each_rule_rejects_low_quality_sample_and_accepts_prose(name):
    assert RULES[name](TextMetrics(" ".join(LOW_QUALITY_SAMPLES[name]).encode()))
    for lang in ("aa", "cc"):
        assert not RULES[name](
            TextMetrics(" ".join(words(random.Random(2), 120, lang)).encode())
        )


def test_verdicts_match_quality_labels(spark, larger_dir):
    labelled_df = queries.quality_verdicts(spark, larger_dir).join(
        queries.read(spark, larger_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.filter("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.99
    )


def test_rules_are_ordered_by_marginal_selectivity_per_cost():
    rules = dict.fromkeys(["slow", "cheap", "echo_of_cheap", "useless"])
    rejection_matrix = np.array(
        [[1, 1, 1, 0], [1, 0, 0, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool
    )
    cascade = order_rules(rules, rejection_matrix, np.array([10, 1, 2, 0.5]))
    expected = [("cheap", 1 / 4), ("slow", 2 / 3), ("useless", 0), ("echo_of_cheap", 0)]
    assert [(stage.name, stage.selectivity) for stage in cascade] == expected


def test_plan_cascade_uses_measured_rule_costs(documents):
    rules = {
        "slow": lambda metrics: sum(range(200_000)) > 0,
        "fast": lambda metrics: True,
    }
    assert [
        stage.name for stage in plan_cascade(documents(enumerate("abcdef")), rules)
    ] == ["fast", "slow"]


def test_cascade_short_circuits_on_first_rejection(documents):
    rules = {
        "empty": lambda metrics: not metrics.words,
        "ratio": lambda metrics: 1 / metrics.n_words > 1,
    }
    cascade = [Stage(name, rule, 0, 0) for name, rule in rules.items()]
    assert_rows_equal(
        apply_cascade(documents([(1, None), (2, "word")]), cascade),
        [(1, "empty", False), (2, None, True)],
    )
