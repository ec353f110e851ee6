"""Shared linear model utilities. Spark aggregates sufficient statistics, and NumPy solves a small linear system.

Features and terms are SQL strings, so the hundred or so aggregates in a pass reach the JVM in one call.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A matrix is numerically singular if the ratio of its smallest to largest eigenvalue is at most this.
SINGULARITY_TOLERANCE = 1e-12


class FeatureStats(NamedTuple):
    """Training statistics for one feature. A constant or all-null feature has a standard deviation of zero."""

    mean: float
    deviation: float
    lowest: float
    highest: float


@dataclass(frozen=True)
class Scaler:
    """Standardises features, given as named SQL expressions, into z-score columns named ``<name>_score``.

    Missing values are imputed with the mean. Values are clipped to the training range, so a data
    entry error cannot produce an extreme prediction.
    """

    features: Mapping[str, str]
    spreads: Mapping[str, FeatureStats]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, str]) -> Scaler:
        features_df = df.selectExpr(
            *(f"{_as_double(sql)} AS {name}" for name, sql in features.items())
        )
        summary_exprs = (
            f"array(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0), min({name}), max({name}))"
            for name in features
        )
        row_count, *summaries = features_df.selectExpr(
            "count(1)", *summary_exprs
        ).first()
        stats = {
            name: FeatureStats(*(value or 0.0 for value in summary))
            for name, summary in zip(features, summaries)
        }
        return cls(features, stats, row_count)

    @property
    def scores(self) -> list[str]:
        return [f"{name}_score" for name in self.features]

    def without(self, feature: str) -> Scaler:
        remaining = [name for name in self.features if name != feature]
        return Scaler(
            {f: self.features[f] for f in remaining},
            {f: self.spreads[f] for f in remaining},
            self.row_count,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"{self._score(name)} AS {name}_score" for name in self.features)
        )

    def in_own_units(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert an intercept and coefficients fitted on z-scores back to the original feature scale."""
        means, stddevs, _, _ = np.array(list(self.spreads.values())).T
        slopes = coefficients[1:] / stddevs
        return np.append(coefficients[0] - slopes @ means, slopes)

    def _score(self, name: str) -> str:
        stats = self.spreads[name]
        if not stats.deviation:
            return "0D"
        mean, stddev, min_value, max_value = map(number, stats)
        clipped = f"least(greatest(coalesce({_as_double(self.features[name])}, {mean}), {min_value}), {max_value})"
        return f"({clipped} - {mean}) / {stddev}"


def sums_of_products(
    df: DataFrame, terms: Sequence[str], extra_exprs: Sequence[str], weight: str = "1"
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix (``sum(weight * a * b)`` per term pair) and the sums of ``extra_exprs`` in one pass."""
    extra_sums_sql = ", ".join(f"coalesce(sum({sql}), 0D)" for sql in extra_exprs)
    products, sums = df.selectExpr(
        _product_sums(terms, weight), f"array({extra_sums_sql})"
    ).first()
    return _to_symmetric_matrix(products, len(terms)), np.array(sums)


def sums_of_products_by(
    df: DataFrame, label: str, terms: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute an unweighted Gram matrix per ``label`` value. The caller must ensure the label has low cardinality."""
    groups = df.groupBy(label).agg(expr(_product_sums(terms, "1"))).collect()
    return {
        value: _to_symmetric_matrix(products, len(terms))
        for value, products in sorted(groups)
    }


def solve_if_unique(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray | None:
    """Solve a symmetric, positive semi-definite system, or return None if it is singular."""
    eigenvalues = np.linalg.eigvalsh(matrix)
    return (
        np.linalg.solve(matrix, vector)
        if eigenvalues[0] > SINGULARITY_TOLERANCE * eigenvalues[-1]
        else None
    )


def linear_combination_sql(coefficients: Iterable[float], terms: Iterable[str]) -> str:
    products = (
        f"{number(coefficient)} * {term}"
        for coefficient, term in zip(coefficients, terms)
    )
    return f"({' + '.join(products)})"


def number(value: float | None) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def _as_double(sql: str) -> str:
    return f"nanvl(double({sql}), NULL)"


def _product_sums(terms: Sequence[str], weight: str) -> str:
    sums = (
        f"coalesce(sum({weight} * {a} * {b}), 0D)"
        for a, b in combinations_with_replacement(terms, 2)
    )
    return f"array({', '.join(sums)})"


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = upper_triangle
    return upper + np.triu(upper, 1).T
