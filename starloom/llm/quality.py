"""Quality filtering with a short-circuit cascade of rules, ordered by measured rejections per second.

A text is kept if no rule rejects it, so rule order affects the run time but not which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from starloom.llm.arrays import as_bytes
from starloom.llm.quality_rules import RULES, TextMetrics, Rule
from starloom.llm.samples import uniform
from starloom.llm.texts import compute_text_metrics


class Stage(NamedTuple):
    """A rule with its mean ``seconds`` per sampled text and its rejection rate among the texts that reach it."""

    name: str
    rule: Rule
    seconds: float
    selectivity: float


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, *, sample_size: int = 2000
) -> list[Stage]:
    """Profile every rule on the executors using about ``sample_size`` texts, then order the rules."""

    def profile_rules(texts: pa.Array) -> list[list]:
        results = [
            [_time_rule(rule, text) for rule in rules.values()]
            for text in as_bytes(texts)
        ]
        return [
            [[result[field_index] for result in row] for row in results]
            for field_index in range(2)
        ]

    texts = docs.select("text")
    sample = texts.filter(
        uniform(monotonically_increasing_id()) * texts.count() < sample_size
    )
    profiles = sample.select(
        compute_text_metrics(
            col("text"), profile_rules, "rejects array<boolean>, seconds array<double>"
        )
    ).collect()
    rejections, seconds = (
        np.reshape(
            [row[0][field_index] for row in profiles], (len(profiles), len(rules))
        )
        for field_index in range(2)
    )
    return order_rules(
        rules, rejections.astype(bool), seconds.sum(axis=0) / max(len(profiles), 1)
    )


def order_rules(
    rules: Mapping[str, Rule], rejections: np.ndarray, seconds: np.ndarray
) -> list[Stage]:
    """Greedily order rules by rejections per second on the remaining sample, breaking ties by lowest cost.

    ``rejections`` has a row per sampled text and a column per rule. Only texts that pass the earlier
    rules are counted, so redundant rules move towards the end.
    """
    cascade, remaining = [], dict(enumerate(rules))
    while remaining:
        rejection_rates = rejections.sum(axis=0) / max(len(rejections), 1)
        best = max(
            remaining,
            key=lambda index: (
                rejection_rates[index] / max(seconds[index], 1e-9),
                -seconds[index],
            ),
        )
        name = remaining.pop(best)
        cascade.append(
            Stage(name, rules[name], float(seconds[best]), float(rejection_rates[best]))
        )
        rejections = rejections[~rejections[:, best]]
    return cascade


def apply_cascade(
    docs: DataFrame, cascade: Sequence[Stage], report: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``TextMetrics`` counts named in ``report``, ``rejected_by`` and ``kept``.

    ``rejected_by`` is the first rule in the cascade to reject the text; later rules are skipped. Null
    texts are treated as empty, and long texts are not truncated. Rows are evaluated independently,
    regardless of id. Other columns are ignored, and empty input gives an empty result.
    """

    def evaluate_rules(metrics: TextMetrics) -> tuple:
        rejected_by = next(
            (stage.name for stage in cascade if stage.rule(metrics)), None
        )
        return (
            *(getattr(metrics, name) for name in report),
            rejected_by,
            rejected_by is None,
        )

    schema = ", ".join(
        [*(f"{name} long" for name in report), "rejected_by string", "kept boolean"]
    )
    result_col = compute_text_metrics(
        col("text"),
        lambda texts: list(
            zip(*map(evaluate_rules, map(TextMetrics, as_bytes(texts))))
        ),
        schema,
    )
    return docs.select("doc_id", result_col.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _time_rule(rule: Rule, text: bytes) -> tuple[bool, float]:
    start = time.thread_time()
    return bool(rule(TextMetrics(text))), time.thread_time() - start
