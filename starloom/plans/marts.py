"""The seven summary marts of the two warehouse versions.

A full build computes them from the persisted star schema. The jobs here publish a single mart directly
from the staging table, producing the same rows without the cost of building the star schema. In every
mart, ``countries`` and ``total_paises`` count facts, not distinct countries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.bands import (
    BANDED_COLUMNS,
    BANDS,
    grouping_column,
    source_column,
)
from starloom.operators.summaries import (
    FACT_COUNT,
    Mart,
    common_grain,
    common_quantities,
    cube_groupings,
    mean,
    present,
    rollup,
    rounded_mean,
    aggregate_staged,
    aggregate_star,
    summarise,
    total,
    value_count,
)
from starloom.schemas import HEALTH_STATS, STAR_V1, STAR_V2, Star, StarFrames
from starloom.session import run_concurrently
from starloom.sources.inputs import read_staged, read_table
from starloom.sources.warehouse import Load, Warehouse

# The published names, groupings and columns of the marts. Version 1 rounds its means; version 2 does not.
MORTALITY_ROLLUP = Mart(
    "mv_mortality_rollup",
    rollup("region", "hdi_category"),
    {
        "countries": FACT_COUNT,
        "total_cases": total("cases"),
        "total_deaths": total("deaths"),
        "avg_mortality_rate": rounded_mean("mortality"),
    },
)
RISK_FACTORS_CUBE = Mart(
    "mv_risk_factors_cube",
    cube_groupings("region", "education_level", "obesity_category", "smoking_category"),
    {
        "countries": FACT_COUNT,
        "avg_incidence": rounded_mean("incidence"),
        "avg_mortality": rounded_mean("mortality"),
    },
)
HEALTHCARE_ANALYSIS = Mart(
    "mv_healthcare_analysis",
    (
        ("region",),
        ("hdi_category",),
        ("screening_category",),
        ("expenditure_category",),
        ("region", "hdi_category"),
        ("region", "screening_category"),
        ("hdi_category", "expenditure_category"),
    ),
    {
        "countries": FACT_COUNT,
        "avg_survival_rate": rounded_mean("survival"),
        "avg_incidence": rounded_mean("incidence"),
    },
)
AGE_SURVIVAL_ANALYSIS = Mart(
    "mv_age_survival_analysis",
    (
        ("region",),
        ("hdi_category",),
        ("diagnosis_age_category",),
        ("region", "hdi_category"),
        ("region", "diagnosis_age_category"),
        ("hdi_category", "diagnosis_age_category"),
    ),
    {
        "countries": FACT_COUNT,
        "avg_survival_rate": rounded_mean("survival"),
        "avg_incidence": rounded_mean("incidence"),
        "avg_mortality": rounded_mean("mortality"),
    },
)
MORTALITY_ANALYSIS = Mart(
    "mv_mortality_analysis",
    rollup("region", "hdi_category"),
    {
        "total_paises": FACT_COUNT,
        "casos_totales": total("cases"),
        "muertes_totales": total("deaths"),
        "tasa_mortalidad_promedio": mean("mortality"),
    },
)
RISK_FACTOR_ANALYSIS = Mart(
    "mv_risk_factor_analysis",
    cube_groupings("obesidad", "tabaquismo"),
    {"incidencia": mean("incidence"), "mortalidad": mean("mortality")},
)
OVERVIEW = Mart(
    "mv_bc_overview",
    cube_groupings("region", "hdi_category"),
    {"countries": FACT_COUNT, "avg_mortality": mean("mortality")},
)

MARTS_V1 = (
    MORTALITY_ROLLUP,
    RISK_FACTORS_CUBE,
    HEALTHCARE_ANALYSIS,
    AGE_SURVIVAL_ANALYSIS,
)
MARTS_V2 = (MORTALITY_ANALYSIS, RISK_FACTOR_ANALYSIS, OVERVIEW)
COVERAGE = "mart_coverage"

BASE_SUMMARY = Mart(
    "base_summary",
    (common_grain(MARTS_V1),),
    {
        "facts": FACT_COUNT,
        "total_cases": total("cases"),
        "total_deaths": total("deaths"),
        "incidence_sum": total("incidence", "decimal(28,2)"),
        "incidence_count": value_count("incidence"),
        "mortality_sum": total("mortality", "decimal(28,2)"),
        "mortality_count": value_count("mortality"),
        "survival_sum": total("survival", "decimal(28,2)"),
        "survival_count": value_count("survival"),
    },
)


def write_marts(load: Load, star: StarFrames, marts: Sequence[Mart]) -> None:
    """Write the given marts from a single pass over the fact table.

    A mart includes the facts that match a member in every dimension it groups by, regardless of other dimensions.
    The ``mart_coverage`` table records the number of facts and cases included in each mart.
    """

    def get_join_keys(mart: Mart) -> list[str]:
        source_columns = set(map(source_column, mart.grain))
        return [
            key
            for key, members in star.members.items()
            if source_columns & set(members.columns)
        ]

    dims = {key: star.members[key] for mart in marts for key in get_join_keys(mart)}
    grain = (*common_grain(marts), *(f"has_{key}" for key in dims))
    quantities = {"cases", *common_quantities(marts)}
    agg_df = load.scratch.keep(
        aggregate_star(StarFrames(star.facts, dims), grain, sorted(quantities), "left")
    )
    filters = {
        mart.name: " AND ".join(f"has_{key}" for key in get_join_keys(mart)) or "true"
        for mart in marts
    }
    stack_args = (
        f"'{name}', zeroifnull(sum(IF({predicate}, facts, 0))), sum(IF({predicate}, cases_sum, NULL))"
        for name, predicate in filters.items()
    )
    coverage = agg_df.selectExpr(
        f"stack({len(marts)}, {', '.join(stack_args)}) AS (mart, facts, total_cases)"
    )
    run_concurrently(
        load.spark,
        partial(load.replace, COVERAGE, coverage),
        *(
            partial(
                load.replace,
                mart.name,
                summarise(agg_df.filter(filters[mart.name]), mart),
            )
            for mart in marts
        ),
    )


def refresh_marts(load: Load, star: StarFrames) -> None:
    """Rebuild any of the seven marts that already exist in the warehouse."""
    if published_marts := [
        mart for mart in (*MARTS_V1, *MARTS_V2) if mart.name in load
    ]:
        write_marts(load, star, published_marts)


def build_from_base_summary(summary_df: DataFrame, mart: Mart) -> DataFrame:
    """Re-aggregate the published base summary into a version 1 mart, or any other grouping of its measures."""
    agg_df = summary_df.withColumnsRenamed(
        {"total_cases": "cases_sum", "total_deaths": "deaths_sum"}
    )
    # The summary has no non-null counts for cases and deaths, so it supports their totals but not their means.
    return summarise(
        agg_df.withColumns(
            dict.fromkeys(["cases_count", "deaths_count"], col("facts"))
        ),
        mart,
    )


def mortality_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish cases, deaths and mean mortality by region and HDI category, with subtotals (version 1)."""
    return _publish_from_staging(spark, data_dir, target, STAR_V1, MORTALITY_ROLLUP)


def risk_factors_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a cube of incidence and mortality by region, education, obesity and smoking (version 1)."""
    return _publish_from_staging(spark, data_dir, target, STAR_V1, RISK_FACTORS_CUBE)


def healthcare_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish survival and incidence by region, HDI category, screening and expenditure (version 1)."""
    return _publish_from_staging(spark, data_dir, target, STAR_V1, HEALTHCARE_ANALYSIS)


def age_survival_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish survival, incidence and mortality by region, HDI category and age at diagnosis (version 1)."""
    return _publish_from_staging(
        spark, data_dir, target, STAR_V1, AGE_SURVIVAL_ANALYSIS
    )


def mortality_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish cases, deaths and mean mortality by region and HDI category, with subtotals (version 2)."""
    return _publish_from_staging(spark, data_dir, target, STAR_V2, MORTALITY_ANALYSIS)


def risk_factor_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a cube of incidence and mortality by obesity and smoking level, high or normal (version 2)."""
    return _publish_from_staging(spark, data_dir, target, STAR_V2, RISK_FACTOR_ANALYSIS)


def overview(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a cube of fact counts and mean mortality by region and HDI category (version 2)."""
    return _publish_from_staging(spark, data_dir, target, STAR_V2, OVERVIEW)


def base_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish sums and counts at the finest grain, from which all four version 1 marts can be derived exactly."""
    with Warehouse(spark, target).load() as load:
        agg_df = aggregate_staged(
            read_staged(spark, data_dir), STAR_V1, BASE_SUMMARY, load.scratch
        )
        return load.replace(BASE_SUMMARY.name, present(agg_df, BASE_SUMMARY))


def banded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every staged row with all seven bands that the marts use."""
    return read_table(spark, data_dir, HEALTH_STATS).select(
        "country", *BANDED_COLUMNS, *map(grouping_column, BANDS)
    )


def _publish_from_staging(
    spark: SparkSession, data_dir: str, target: str | None, star: Star, mart: Mart
) -> DataFrame:
    with Warehouse(spark, target).load() as load:
        agg_df = aggregate_staged(
            read_staged(spark, data_dir), star, mart, load.scratch
        )
        return load.replace(mart.name, summarise(agg_df, mart))
