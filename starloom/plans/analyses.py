"""Analyses of the raw staged reports, using each row's own values rather than joined dimension attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnull,
    rank,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from starloom.functions.bands import grouping_column
from starloom.functions.numbers import rounded_ratio
from starloom.operators import statistics
from starloom.operators.joins import (
    all_not_null,
    join_null_safe,
    allow_skew_join,
    with_empty_groups,
)
from starloom.operators.summaries import (
    FACT_COUNT,
    Mart,
    cube_groupings,
    aggregate_grouping_sets,
    present,
    rounded_mean,
    aggregate_rows,
)
from starloom.schemas import FACTOR_COLUMNS, HEALTH_STATS, HEALTHCARE_COLUMNS
from starloom.sources.inputs import read_table
from starloom.sources.warehouse import Warehouse

CORRECTED_ROLLUP = "mortality_rollup_corrected"
COUNTRY_CUBE = Mart(
    "country_cube",
    cube_groupings(
        "country",
        "education_level",
        "obesity_category",
        "smoking_category",
        "screening_category",
        "expenditure_category",
    ),
    {"reports": FACT_COUNT, "avg_incidence": rounded_mean("incidence")},
    with_level=True,
)
OUTCOME_COLUMNS = ("cases_per_100k", "mortality_rate", "survival_rate")


def corrected_mortality_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the mortality rollup without the star schema's join fan-out and dropped rows.

    Each distinct report is counted exactly once, and ``countries`` counts distinct names. Rates are
    pooled from the underlying counts so that small populations are not weighted the same as large ones.
    """
    cases, deaths, women = map(
        col, ("breast_cancer_cases", "breast_cancer_deaths", "women_population")
    )
    has_mortality_inputs = cases.isNotNull() & deaths.isNotNull()
    has_incidence_inputs = cases.isNotNull() & (women > 0)
    country_totals_df = (
        read_table(spark, data_dir, HEALTH_STATS)
        .distinct()
        .groupBy("region", "hdi_category", "country")
        .agg(
            count("*").alias("reports"),
            F.sum(cases).alias("cases"),
            F.sum(deaths).alias("deaths"),
            F.sum(when(has_mortality_inputs, deaths)).alias("mortality_deaths"),
            F.sum(when(has_mortality_inputs, cases)).alias("mortality_cases"),
            F.sum(when(has_incidence_inputs, cases)).alias("incidence_cases"),
            F.sum(when(has_incidence_inputs, women.cast("double"))).alias(
                "incidence_women"
            ),
        )
    )
    rollup_df = (
        with_empty_groups(country_totals_df, "reports")
        .rollup("region", "hdi_category")
        .agg(
            F.sum("reports").alias("reports"),
            count_distinct("country").alias("countries"),
            F.sum("cases").alias("total_cases"),
            F.sum("deaths").alias("total_deaths"),
            try_divide(
                100.0 * F.sum("mortality_deaths"), F.sum("mortality_cases")
            ).alias("pooled_mortality"),
            try_divide(
                100_000.0 * F.sum("incidence_cases"), F.sum("incidence_women")
            ).alias("pooled_incidence"),
            grouping_id().cast("int").alias("level"),
        )
    )
    mart_df = rollup_df.filter("reports > 0 OR level = 3").select(
        "level", *rollup_df.columns[:-1]
    )
    return Warehouse(spark, target).publish(CORRECTED_ROLLUP, mart_df)


def top_countries_by_region(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each region's top countries by deaths per 100,000 women, including ties, with their share of its deaths."""
    totals_df = (
        read_table(spark, data_dir, HEALTH_STATS)
        .filter(
            all_not_null(["country", "region", "breast_cancer_deaths"])
            & (col("women_population") > 0)
        )
        .groupingSets([["region", "country"], ["region"]], "region", "country")
        .agg(
            F.sum("breast_cancer_deaths").alias("total_deaths"),
            F.sum("women_population").alias("women"),
        )
    )
    # Carry each region's subtotal as a row with a null country. Each task can then prune to its local top N
    # countries, so the window that attaches the subtotal processes only a few rows.
    deaths = col("total_deaths")
    is_subtotal = isnull("country")
    death_rate = rounded_ratio(
        deaths.cast("decimal(20,0)") * 100_000, col("women"), "decimal(20,2)"
    )
    region_deaths = F.max(when(is_subtotal, deaths)).over(Window.partitionBy("region"))
    return (
        totals_df.withColumn("death_rate", death_rate)
        .withColumn(
            "place",
            rank().over(
                Window.partitionBy("region", is_subtotal).orderBy(desc("death_rate"))
            ),
        )
        .filter(col("place") <= places)
        .withColumn("share_of_region", try_divide(deaths, region_deaths))
        .filter(~is_subtotal)
        .select(
            "region",
            "country",
            "place",
            "total_deaths",
            "women",
            "death_rate",
            "share_of_region",
        )
    )


def standardised_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's observed deaths with those expected from stratum-level case fatality rates.

    Reports are stratified by HDI category and diagnosis-age band to control for development level
    and late diagnosis. A ``ratio`` above 1 means more deaths than expected, and an absolute
    ``z_score`` above 3 indicates a statistically significant difference.
    """
    strata = ["hdi_category", "diagnosis_age_category"]
    country_strata_df = (
        read_table(spark, data_dir, HEALTH_STATS)
        .filter(
            "country IS NOT NULL AND breast_cancer_deaths BETWEEN 0 AND breast_cancer_cases"
        )
        .groupBy("country", *map(grouping_column, strata))
        .agg(
            F.sum("breast_cancer_cases").alias("cases"),
            F.sum("breast_cancer_deaths").alias("deaths"),
        )
    )
    stratum_rates_df = country_strata_df.groupBy(*strata).agg(
        try_divide(F.sum("deaths"), F.sum("cases")).alias("fatality")
    )
    cases = col("cases")
    fatality = zeroifnull("fatality")
    observed = F.sum("deaths")
    expected = F.sum(cases * fatality)
    variance = F.sum(cases * fatality * (1 - fatality))
    return (
        join_null_safe(country_strata_df, allow_skew_join(stratum_rates_df), strata)
        .groupBy("country")
        .agg(
            F.sum(cases).alias("total_cases"),
            observed.alias("total_deaths"),
            expected.alias("expected_deaths"),
            try_divide(observed, expected).alias("ratio"),
            try_divide(observed - expected, sqrt(variance)).alias("z_score"),
        )
    )


def iceberg_cube(spark: SparkSession, data_dir: str, one_in: int = 200) -> DataFrame:
    """Compute the six-dimensional country cube, keeping cells with at least ``1 / one_in`` of all reports."""
    reports_df = read_table(spark, data_dir, HEALTH_STATS)
    cube_df = aggregate_grouping_sets(
        aggregate_rows(reports_df, COUNTRY_CUBE.grain, COUNTRY_CUBE.quantities),
        COUNTRY_CUBE,
    )
    return present(
        cube_df.filter(col("facts") * one_in >= reports_df.select(count("*")).scalar()),
        COUNTRY_CUBE,
    )


def survival_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact survival rate quartiles by region and HDI category. Quartiles are robust to data entry errors."""
    reports_df = read_table(spark, data_dir, HEALTH_STATS)
    return statistics.compute_quartile_rollup(
        reports_df, ["region", "hdi_category"], "survival_rate"
    )


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each risk factor and healthcare metric with incidence, mortality and survival."""
    reports_df = read_table(spark, data_dir, HEALTH_STATS)
    correlations_df = statistics.compute_pairwise_correlations(
        reports_df, (*FACTOR_COLUMNS, *HEALTHCARE_COLUMNS), OUTCOME_COLUMNS
    )
    return correlations_df.withColumnsRenamed(
        {"x_column": "driver", "y_column": "outcome"}
    )


def clipped_mortality(
    spark: SparkSession, data_dir: str, deviations: int = 3, max_passes: int = 20
) -> DataFrame:
    """Compute each region's mean mortality after iterative sigma clipping at ``deviations`` standard deviations."""
    reports_df = read_table(spark, data_dir, HEALTH_STATS)
    clipped_df = statistics.clip_outliers(
        reports_df, ["region"], "mortality_rate", deviations, max_passes
    )
    return clipped_df.withColumnRenamed("passes", "rounds")
