"""Predictive models for imputing or cross-checking reported values.

Each model is fitted in two passes over all training rows and then applied as a plain SQL expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from starloom.models.fitting import (
    Scaler,
    linear_combination_sql,
    sums_of_products,
    sums_of_products_by,
)
from starloom.schemas import CLEAN_STATS, FACTOR_COLUMNS, HEALTH_STATS, STAT_REVISIONS
from starloom.sources.inputs import read_table

HDI_CLASSES = ("Low", "Medium", "High", "Very High")
HDI_FEATURES = {
    **{
        column: column
        for column in (
            "median_age",
            *FACTOR_COLUMNS,
            "screening_rate",
            "access_to_care",
        )
    },
    "log_expenditure": "ln(healthcare_expenditure)",
}

# The case fatality ratio is unreliable for small case counts; at this count it gets half weight.
CASE_SMOOTHING = 100
_SMOOTHED_CASES = f"IF(breast_cancer_deaths BETWEEN 0 AND breast_cancer_cases, breast_cancer_cases, NULL) + {CASE_SMOOTHING}L"
SURVIVAL_FEATURES = {
    "urbanization_rate": "urbanization_rate",
    "access_to_care": "access_to_care",
    "log_gdp": "ln(gdp_per_capita)",
    "log_expenditure": "ln(healthcare_expenditure)",
    "trusted_fatality": f"breast_cancer_deaths / ({_SMOOTHED_CASES})",
    "trust": f"breast_cancer_cases / ({_SMOOTHED_CASES})",
}
SURVIVAL_IS_VALID = "survival_rate BETWEEN 0 AND 100"

# Added to the diagonal of a system so that constant or duplicated features do not make it singular.
RIDGE_PENALTY = 1e-6


class Model(NamedTuple):
    """A fitted model, stored as a SQL expression over its standardised features."""

    scaler: Scaler
    sql: str

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction, which is never null, as ``output_column``."""
        return self.scaler.apply(df).selectExpr(
            *df.columns, f"{self.sql} AS {output_column}"
        )


def fit_classifier(
    df: DataFrame, features: Mapping[str, str], label: str, classes: Sequence[str]
) -> Model:
    """Fit a linear discriminant analysis classifier on the rows whose ``label`` is in ``classes``."""
    labelled = df.filter(col(label).isin(*classes))
    scaler = Scaler.fit(labelled, features)
    if not scaler.row_count:
        return Model(scaler, f"'{classes[0]}'")
    terms = ["1D", *scaler.scores]
    # The intercept is the first term, so row 0 of each Gram matrix holds the class size and its z-score sums.
    gram_matrices = sums_of_products_by(scaler.apply(labelled), label, terms)
    class_sizes = {name: matrix[0, 0] for name, matrix in gram_matrices.items()}
    class_means = {
        name: matrix[0, 1:] / class_sizes[name]
        for name, matrix in gram_matrices.items()
    }
    within_scatter = sum(
        gram_matrices[name][1:, 1:] - class_sizes[name] * np.outer(mean, mean)
        for name, mean in class_means.items()
    )
    precision = np.linalg.inv(
        within_scatter / scaler.row_count + RIDGE_PENALTY * np.eye(len(features))
    )
    candidates = []
    for name, mean in class_means.items():
        weights = precision @ mean
        score = linear_combination_sql(
            [np.log(class_sizes[name]) - weights @ mean / 2, *weights], terms
        )
        candidates.append(f"struct({score} AS score, '{name}' AS class)")
    return Model(scaler, f"array_max(array({', '.join(candidates)})).class")


def fit_regressor(
    df: DataFrame, features: Mapping[str, str], outcome: str, default: float
) -> Model:
    """Fit a linear regression with mean imputation. With no training rows, the model always predicts ``default``."""
    scaler = Scaler.fit(df, features)
    terms = ["1D", *scaler.scores]
    if not scaler.row_count:
        return Model(scaler, linear_combination_sql([default], terms))
    xtx, xty = sums_of_products(
        scaler.apply(df), terms, [f"{term} * {outcome}" for term in terms]
    )
    ridge = RIDGE_PENALTY * scaler.row_count * np.diag([0, *[1] * len(features)])
    return Model(
        scaler, linear_combination_sql(np.linalg.solve(xtx + ridge, xty), terms)
    )


def predict_hdi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each revision's HDI category from its health metrics and return it with the reported category."""
    model = fit_classifier(
        read_table(spark, data_dir, HEALTH_STATS),
        HDI_FEATURES,
        "hdi_category",
        HDI_CLASSES,
    )
    revisions = read_table(spark, data_dir, STAT_REVISIONS).filter("NOT withdrawn")
    return (
        model.predict(revisions, "predicted_hdi")
        .select("revision_id", "hdi_category", "predicted_hdi")
        .distinct()
    )


def impute_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or out-of-range survival rates in the cleaned table with a model fitted on the staged reports."""
    train_df = read_table(spark, data_dir, HEALTH_STATS).filter(SURVIVAL_IS_VALID)
    model = fit_regressor(train_df, SURVIVAL_FEATURES, "survival_rate", default=50)
    estimates = model.predict(
        read_table(spark, data_dir, CLEAN_STATS), "estimate"
    ).select(
        "line_no",
        when(expr(SURVIVAL_IS_VALID), col("survival_rate")).alias("known_survival"),
        least(greatest("estimate", lit(0)), lit(100)).alias("predicted_survival"),
    )
    return estimates.withColumn(
        "filled_survival", coalesce("known_survival", "predicted_survival")
    )
