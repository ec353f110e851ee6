"""Reports over the stored star schema (the earlier warehouse, with multi-year history) and its revision feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, lit, when

from starloom.functions.bands import grouping_column, source_column
from starloom.operators.facts import join_dimensions
from starloom.operators.revisions import get_latest_as_of
from starloom.operators.summaries import (
    FACT_COUNT,
    Mart,
    cube_groupings,
    present,
    rollup,
    rounded_mean,
    aggregate_by_country,
    aggregate_star,
    summarise,
    total,
)
from starloom.plans.marts import MORTALITY_ROLLUP
from starloom.schemas import FLAT_COLUMNS, StarFrames
from starloom.sources.inputs import read_revisions, read_stored_star
from starloom.sources.warehouse import Warehouse

OUTCOME_MEASURES = {
    "facts": FACT_COUNT,
    "total_cases": total("cases"),
    "total_deaths": total("deaths"),
    "avg_survival_rate": rounded_mean("survival"),
}
CUBE_WITH_LEVELS = Mart(
    "cube_with_levels",
    cube_groupings(
        "region", "education_level", "obesity_category", "screening_category"
    ),
    OUTCOME_MEASURES,
    with_level=True,
)
YEARLY_ROLLUP = Mart(
    "yearly_rollup",
    rollup("year", "region", "hdi_category")[:-1],
    MORTALITY_ROLLUP.measures,
    with_level=True,
)
COUNTRY_YEARS = Mart("country_years", (("country_name", "year"),), OUTCOME_MEASURES)
AGE_BANDS = Mart(
    "age_bands",
    (("region", "year", "diagnosis_age_category"),),
    {"facts": FACT_COUNT, "survival": rounded_mean("survival")},
)
FLAT_FACTS = "flat_facts"

# Crosstab column suffix for each diagnosis-age band.
AGE_BAND_SUFFIXES = {"Temprana": "temprana", "Media": "media", "Tardía": "tardia"}
DEFAULT_CELL = {
    "region": "Europe",
    "obesity_category": "Alta",
    "smoking_category": "Media",
}
QUARTER_ENDS = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1))


def cube_with_levels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a four-column cube of facts that match every dimension; ``level`` distinguishes subtotals from nulls."""
    agg_df = aggregate_star(
        read_stored_star(spark, data_dir),
        CUBE_WITH_LEVELS.grain,
        CUBE_WITH_LEVELS.quantities,
    )
    return Warehouse(spark, target).publish(
        CUBE_WITH_LEVELS.name, summarise(agg_df, CUBE_WITH_LEVELS)
    )


def rollup_for_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2022, 2023)
) -> DataFrame:
    """Roll up mortality for each requested year; a year without facts still gets its total row."""
    facts, members = read_stored_star(spark, data_dir, "country_id")
    filtered_star = StarFrames(facts.filter(col("year").isin(*years)), members)
    agg_df = aggregate_by_country(
        filtered_star, YEARLY_ROLLUP.grain, YEARLY_ROLLUP.quantities
    )
    rollup_df = summarise(agg_df, YEARLY_ROLLUP, year=years)
    return rollup_df.select(
        "year", "level", "region", "hdi_category", *YEARLY_ROLLUP.measures
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly cases, deaths and survival by country, with year-over-year changes for consecutive years only."""
    star = read_stored_star(spark, data_dir, "country_id")
    agg_df = aggregate_by_country(star, COUNTRY_YEARS.grain, COUNTRY_YEARS.quantities)
    yearly_df = present(
        agg_df.filter("country_name IS NOT NULL AND year IS NOT NULL"), COUNTRY_YEARS
    )
    window = Window.partitionBy("country_name").orderBy("year")
    has_prior_year = lag("year").over(window) + 1 == col("year")
    metrics = {
        "cases_change": "total_cases",
        "deaths_change": "total_deaths",
        "survival_change": "avg_survival_rate",
    }
    return yearly_df.withColumns(
        {
            name: when(has_prior_year, col(column) - lag(column).over(window))
            for name, column in metrics.items()
        }
    )


def survival_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact counts and mean survival by region and year, pivoted on diagnosis-age band."""
    agg_df = aggregate_by_country(
        read_stored_star(spark, data_dir, "country_id"),
        AGE_BANDS.grain,
        AGE_BANDS.quantities,
    )
    pivot_exprs = (
        F.max(when(col("diagnosis_age_category") == band, col(measure))).alias(
            f"{measure}_{suffix}"
        )
        for measure in AGE_BANDS.measures
        for band, suffix in AGE_BAND_SUFFIXES.items()
    )
    count_columns = [f"facts_{suffix}" for suffix in AGE_BAND_SUFFIXES.values()]
    return (
        present(agg_df, AGE_BANDS)
        .groupBy("region", "year")
        .agg(*pivot_exprs)
        .fillna(0, count_columns)
    )


def drill_through(
    spark: SparkSession, data_dir: str, cell: Mapping[str, str | None] = DEFAULT_CELL
) -> DataFrame:
    """Return the fact rows for one cell of the risk factors cube, with their dimension attributes."""
    star = read_stored_star(spark, data_dir, "country_id", "demo_id", "factor_id")
    return filter_facts_by_cell(star, cell).select(
        "fact_id",
        "year",
        "country_name",
        "hdi_category",
        "education_level",
        "obesity_rate",
        "smoking_rate",
        "breast_cancer_cases",
        "breast_cancer_deaths",
        "cases_per_100k",
        "mortality_rate",
    )


def filter_facts_by_cell(star: StarFrames, cell: Mapping[str, str | None]) -> DataFrame:
    """Join the facts to their dimensions and keep the rows whose column or band values match ``cell``.

    Spark pushes each predicate down to its dimension. The filtered dimensions are joined first,
    so facts outside the cell are dropped before any shuffle join.
    """
    filter_columns = set(map(source_column, cell))
    df = join_dimensions(
        star,
        selective=[
            key for key, dim in star.members.items() if filter_columns & {*dim.columns}
        ],
    )
    for column, value in cell.items():
        if source_column(column) not in df.columns:
            raise ValueError(f"The star has no column or band named {column}")
        df = df.filter(grouping_column(column).eqNullSafe(value))
    return df


def flatten_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema as a denormalized table in the flat file's layout, keeping facts with missing members."""
    facts, members = read_stored_star(spark, data_dir)
    flagged_dims = {
        key: dim.withColumn(f"has_{key}", lit(True)) for key, dim in members.items()
    }
    joined_df = join_dimensions(
        StarFrames(facts, flagged_dims), "left"
    ).withColumnRenamed("country_name", "country")
    missing_count = sum(isnull(f"has_{key}").cast("int") for key in members)
    flat_df = joined_df.select(
        "fact_id", "year", *FLAT_COLUMNS, missing_count.alias("missing_dimensions")
    )
    return Warehouse(spark, target).publish(FLAT_FACTS, flat_df)


def totals_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Compute point-in-time totals by year and region, using only the revisions received before each cutoff."""
    columns = ["year", "region", "breast_cancer_cases", "breast_cancer_deaths"]
    return (
        get_latest_as_of(read_revisions(spark, data_dir), cutoffs, columns)
        .groupBy("as_of", "year", "region")
        .agg(
            count("*").alias("reports"),
            F.sum("breast_cancer_cases").alias("total_cases"),
            F.sum("breast_cancer_deaths").alias("total_deaths"),
        )
    )
