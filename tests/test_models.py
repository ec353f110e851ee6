"""Validate the models against NumPy reference fits and held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.models import clusters, forecast, predictions, regressions
from starloom.plans.terms_sql import FACTORS, present
from starloom.sources.inputs import read_stored_star
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.tables import report, write_tables


def build_design_matrix(data_dir, columns, condition):
    """Build a matrix of an intercept and the given columns from complete rows that satisfy the condition."""
    sql = f"SELECT 1, {columns} FROM health_stats WHERE {present(columns)} AND {condition}"
    return np.array(fetch_sql_rows(data_dir, sql), dtype=float)


def test_survival_regression_matches_least_squares_fit(spark, sample_dir):
    columns = "screening_rate, access_to_care, smoking_rate, healthcare_expenditure, survival_rate"
    matrix = build_design_matrix(
        sample_dir,
        columns,
        "survival_rate BETWEEN 0 AND 100 AND healthcare_expenditure > 0",
    )
    features = np.column_stack([matrix[:, :4], np.log(matrix[:, 4])])
    survival = matrix[:, 5]
    coefficients, (residual_sum_squares,), _, _ = np.linalg.lstsq(features, survival)
    fit_stats = (len(matrix), 1 - residual_sum_squares / survival.var() / len(matrix))
    terms = zip(["intercept", *regressions.SURVIVAL_TERMS], coefficients)
    assert_rows_equal(
        regressions.survival_regression(spark, sample_dir),
        [(*term, *fit_stats) for term in terms],
    )


def test_rate_ratios_match_maximum_likelihood_fit(spark, sample_dir):
    columns = f"{FACTORS}, screening_rate, breast_cancer_cases, women_population"
    matrix = build_design_matrix(
        sample_dir, columns, "breast_cancer_cases >= 0 AND women_population > 0"
    )
    features = matrix[:, :-2]
    cases = matrix[:, -2]
    exposure = matrix[:, -1] / 100_000
    coefficients = np.log([cases.sum() / exposure.sum(), *[1] * 7])
    for _ in range(30):
        expected_cases = exposure * np.exp(features @ coefficients)
        coefficients += np.linalg.solve(
            features.T * expected_cases @ features,
            features.T @ (cases - expected_cases),
        )
    terms = zip(["intercept", *regressions.INCIDENCE_TERMS], np.exp(coefficients))
    assert_rows_equal(
        regressions.incidence_rate_ratios(spark, sample_dir),
        [(*term, len(matrix)) for term in terms],
    )


def test_least_squares_handles_collinear_features_and_constant_target(spark):
    df = spark.range(20).selectExpr("id / 10 AS x", "sin(id) AS y")
    assert (
        regressions.fit_least_squares(
            df, {"a": "x", "b": "3 * x + 1"}, "y"
        ).coefficients
        is None
    )
    assert (
        regressions.fit_least_squares(df, {"a": "x", "b": "0.1"}, "y").coefficients
        is None
    )
    constant_fit = regressions.fit_least_squares(df, {"a": "x"}, "0.1")
    assert (list(constant_fit.coefficients), constant_fit.r_squared) == (
        pytest.approx([0.1, 0]),
        None,
    )


@pytest.mark.parametrize("cases", ["0", "IF(x = 1, 5, 0)"])
def test_poisson_returns_no_coefficients_without_finite_fit(spark, cases):
    df = spark.range(10, numPartitions=1).selectExpr("id % 2 AS x")
    assert regressions.fit_poisson(df, {"x": "x"}, cases, "1D").coefficients is None


def test_raises_when_fit_does_not_converge(spark, monkeypatch):
    df = spark.range(50, numPartitions=1).selectExpr("id AS x")
    with pytest.raises(RuntimeError, match="not settled"):
        regressions.fit_poisson(df, {"x": "x"}, "x % 7", "1D", max_steps=1)
    monkeypatch.setattr(clusters, "MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        clusters.cluster_rows(df, ["x"], 3, seed=1, max_iterations=1)


def test_regressions_return_null_estimates_for_empty_input(spark, empty_dir):
    assert_rows_equal(
        regressions.survival_regression(spark, empty_dir).drop("term"),
        [(None, 0, None)] * 5,
    )
    assert_rows_equal(
        regressions.incidence_rate_ratios(spark, empty_dir).drop("term"),
        [(None, 0)] * 8,
    )


def test_risk_profiles_converge_with_low_within_cluster_variance(spark, larger_dir):
    profiles = clusters.risk_profiles(spark, larger_dir).collect()
    members = fetch_sql_rows(
        larger_dir,
        f"SELECT DISTINCT {FACTORS} FROM health_stats WHERE {present(FACTORS)}",
    )
    assert sorted(row[:-1] for row in profiles) == sorted(members)
    matrix = np.array(profiles, dtype=float)
    points = matrix[:, :-1] / matrix[:, :-1].std(axis=0)
    labels = matrix[:, -1].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("members", [0, 1, 4])
def test_small_input_gets_one_cluster_per_distinct_member(spark, tmp_path, members):
    data_dir = write_tables(
        tmp_path,
        health_stats=[report(obesity_rate=rate) for rate in range(members)] * 2,
    )
    assert_rows_equal(
        clusters.risk_profiles(spark, data_dir).select("cluster"),
        [(label,) for label in range(members)],
    )


def test_classifier_beats_majority_class_baseline_on_revision_feed(spark, larger_dir):
    ((majority_class,),) = fetch_sql_rows(
        larger_dir, "SELECT mode(hdi_category) FROM health_stats"
    )
    predictions_df = predictions.predict_hdi(spark, larger_dir).filter(
        col("hdi_category").isin(*predictions.HDI_CLASSES)
    )
    _, observed, predicted = np.array(predictions_df.collect()).T
    assert (observed == predicted).mean() >= (observed == majority_class).mean() + 0.2


def test_imputation_beats_mean_baseline_on_cleaned_table(spark, larger_dir):
    ((mean,),) = fetch_sql_rows(
        larger_dir,
        "SELECT avg(survival_rate) FROM health_stats WHERE survival_rate >= 0",
    )
    _, observed, predicted, _ = np.array(
        predictions.impute_survival(spark, larger_dir).dropna().collect()
    ).T
    assert np.linalg.norm(observed - predicted) <= 0.7 * np.linalg.norm(observed - mean)


def test_every_row_gets_a_valid_prediction(spark, on_every_input):
    def check(data_dir):
        predictions_df = predictions.predict_hdi(spark, data_dir)
        expected_sql = "SELECT DISTINCT revision_id, hdi_category, true FROM stat_revisions WHERE NOT withdrawn"
        is_valid_class = col("predicted_hdi").isin(*predictions.HDI_CLASSES)
        assert_rows_equal(
            predictions_df.withColumn("predicted_hdi", is_valid_class),
            fetch_sql_rows(data_dir, expected_sql),
        )
        source_rates = dict(
            fetch_sql_rows(data_dir, "SELECT line_no, survival_rate FROM clean_stats")
        )
        for line_no, observed, predicted, imputed in predictions.impute_survival(
            spark, data_dir
        ).collect():
            rate = source_rates.pop(line_no)
            assert 0 <= predicted <= 100
            assert (observed, imputed) == (
                (rate, rate)
                if rate is not None and 0 <= rate <= 100
                else (None, predicted)
            )
        assert not source_rates

    on_every_input(check)


HISTORY_SCHEMA = "country_name string, year int, deaths double, women double"


def test_forecast_follows_trend_and_widens_interval_for_sparse_data(spark):
    rising_rows = [
        ("Rising", 2015 + step, 200_000 * 1.02**step, 1e9) for step in range(8)
    ]
    history_df = spark.createDataFrame(
        [*rising_rows, ("Once", 2019, 2.0, 1e4), ("Spared", 2020, 0.0, 1e4)],
        HISTORY_SCHEMA,
    )
    forecasts = {
        row.country_name: row
        for row in forecast.project_rates(history_df, 1, 0.95).collect()
    }
    assert {row.year for row in forecasts.values()} == {2023}
    assert forecasts["Rising"].death_rate == pytest.approx(20 * 1.02**8, rel=0.005)
    assert (forecasts["Once"].death_rate, forecasts["Once"].yearly_change) == (
        pytest.approx(20),
        0,
    )
    assert forecasts["Once"].high > 2 * forecasts["Once"].death_rate
    assert all(0 < row.low < row.death_rate < row.high for row in forecasts.values())


def test_prediction_interval_covers_holdout_year(spark, larger_dir, scratch):
    history_df = scratch.keep(
        forecast.yearly_deaths(read_stored_star(spark, larger_dir, "country_id"))
    )
    backtest_df = forecast.project_rates(
        history_df.filter("year < 2022"), 1, 0.95
    ).join(history_df, ["country_name", "year"])
    coverage = backtest_df.selectExpr(
        "avg(int(100000 * deaths / women BETWEEN low AND high))"
    ).first()[0]
    assert 0.85 <= coverage <= 0.995


def test_forecast_returns_three_years_per_country(spark, on_every_input):
    def check(data_dir):
        expected_sql = """SELECT DISTINCT country_name, 3 FROM stored_facts JOIN stored_country USING (country_id)
                       WHERE country_name IS NOT NULL AND year IS NOT NULL
                         AND breast_cancer_deaths >= 0 AND women_population > 0"""
        forecast_df = forecast.forecast_death_rates(spark, data_dir).dropna()
        assert_rows_equal(
            forecast_df.groupBy("country_name").count(),
            fetch_sql_rows(data_dir, expected_sql),
        )

    on_every_input(check)
