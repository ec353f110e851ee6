"""Explanatory regression models for survival and incidence."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, explode, expr, lit, map_from_arrays

from starloom.models.fitting import (
    Scaler,
    linear_combination_sql,
    solve_if_unique,
    sums_of_products,
)
from starloom.operators.joins import all_not_null, constant_rows
from starloom.schemas import FACTOR_COLUMNS, HEALTH_STATS
from starloom.sources.inputs import read_table

SURVIVAL_TERMS = {
    "screening_rate": "screening_rate",
    "access_to_care": "access_to_care",
    "smoking_rate": "smoking_rate",
    "log_expenditure": "ln(healthcare_expenditure)",
}
INCIDENCE_TERMS = {column: column for column in (*FACTOR_COLUMNS, "screening_rate")}

# Newton's method converges quadratically, so a final step this small leaves an error near 1e-12.
CONVERGENCE_TOLERANCE = 1e-6
# A step this large with an expected log-likelihood gain this small means a coefficient is diverging.
RUNAWAY_STEP, RUNAWAY_GAIN = 0.01, 1e-9


class RegressionFit(NamedTuple):
    """A regression result. ``coefficients`` is the intercept and one slope per feature, or None if unidentifiable."""

    coefficients: np.ndarray | None
    rows_used: int
    r_squared: float | None = None


def fit_least_squares(
    df: DataFrame, features: Mapping[str, str], outcome: str
) -> RegressionFit:
    """Regress ``outcome`` on the features by ordinary least squares in two passes. Expects rows without nulls."""
    joint_scaler = Scaler.fit(df, {**features, "outcome": outcome})
    scaler = joint_scaler.without("outcome")
    outcome_stats = joint_scaler.spreads["outcome"]
    terms = ["1D", *scaler.scores]
    xtx, xty = sums_of_products(
        joint_scaler.apply(df), terms, [f"{term} * outcome_score" for term in terms]
    )
    solution = solve_if_unique(xtx, xty)
    if solution is None:
        return RegressionFit(None, scaler.row_count)
    coefficients = scaler.in_own_units(solution) * outcome_stats.deviation
    coefficients[0] += outcome_stats.mean
    return RegressionFit(
        coefficients,
        scaler.row_count,
        solution @ xty / scaler.row_count if outcome_stats.deviation else None,
    )


def fit_poisson(
    df: DataFrame,
    features: Mapping[str, str],
    count: str,
    exposure: str,
    max_steps: int = 100,
) -> RegressionFit:
    """Fit a Poisson regression of ``count`` with mean ``exposure * exp(linear predictor)`` by maximum likelihood.

    Each Newton step is one pass without a shuffle, and about four suffice. A step that lowers the
    likelihood is halved. The coefficients are None if the fit is singular or diverges. Otherwise,
    failure to converge within ``max_steps`` raises ``RuntimeError``.
    """
    scaler = Scaler.fit(df, features)
    terms = ["1D", *scaler.scores]
    scaled = scaler.apply(df).selectExpr(
        *scaler.scores, f"double({count}) AS count", f"{exposure} AS exposure"
    )

    # Initialise with a weighted least-squares fit to the observed log rates.
    observed = scaled.selectExpr(
        "*", "(count + 0.5D) * ln((count + 0.5D) / exposure) AS pull"
    )
    coefficients = solve_if_unique(
        *sums_of_products(
            observed, terms, [f"{term} * pull" for term in terms], "(count + 0.5D)"
        )
    )
    if coefficients is None:
        return RegressionFit(None, scaler.row_count)
    best_log_likelihood, step = -np.inf, 0.0
    for _ in range(max_steps):
        candidate = coefficients + step
        expected = scaled.selectExpr(
            "*", f"{linear_combination_sql(candidate, terms)} AS log_rate"
        ).selectExpr("*", "exposure * exp(log_rate) AS expected")
        gradient_exprs = [f"{term} * (count - expected)" for term in terms]
        fisher_information, (*gradient, log_likelihood) = sums_of_products(
            expected,
            terms,
            [*gradient_exprs, "count * log_rate - expected"],
            "expected",
        )
        if not np.isfinite(
            log_likelihood
        ) or log_likelihood < best_log_likelihood - 1e-9 * abs(log_likelihood):
            step /= 2
            continue
        coefficients = candidate
        best_log_likelihood = log_likelihood
        step = solve_if_unique(fisher_information, np.array(gradient))
        if step is None or (
            np.abs(step).max() > RUNAWAY_STEP and step @ gradient < RUNAWAY_GAIN
        ):
            return RegressionFit(None, scaler.row_count)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return RegressionFit(
                scaler.in_own_units(coefficients + step), scaler.row_count
            )
    raise RuntimeError(f"The Poisson fit has not settled after {max_steps} steps")


def survival_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the survival rate on screening, access to care, smoking and log healthcare expenditure."""
    is_valid = expr("survival_rate BETWEEN 0 AND 100") & all_not_null(
        SURVIVAL_TERMS.values()
    )
    fit = fit_least_squares(
        read_table(spark, data_dir, HEALTH_STATS).filter(is_valid),
        SURVIVAL_TERMS,
        "survival_rate",
    )
    return _coefficients_to_df(spark, SURVIVAL_TERMS, fit).withColumn(
        "r_squared", lit(fit.r_squared).cast("double")
    )


def incidence_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incidence rate ratio per unit of each risk rate, using the female population as exposure."""
    is_valid = expr("breast_cancer_cases >= 0 AND women_population > 0") & all_not_null(
        INCIDENCE_TERMS
    )
    reports = read_table(spark, data_dir, HEALTH_STATS).filter(is_valid)
    fit = fit_poisson(
        reports, INCIDENCE_TERMS, "breast_cancer_cases", "women_population / 100000"
    )
    return _coefficients_to_df(spark, INCIDENCE_TERMS, fit).select(
        "term", exp("coefficient").alias("rate_ratio"), "rows_used"
    )


def _coefficients_to_df(
    spark: SparkSession, features: Iterable[str], fit: RegressionFit
) -> DataFrame:
    terms = ["intercept", *features]
    values = (
        [None] * len(terms) if fit.coefficients is None else fit.coefficients.tolist()
    )
    coefficient_map = map_from_arrays(lit(terms), lit(values).cast("array<double>"))
    rows_used = lit(fit.rows_used).cast("bigint")
    return constant_rows(
        spark,
        explode(coefficient_map).alias("term", "coefficient"),
        rows_used.alias("rows_used"),
    )
