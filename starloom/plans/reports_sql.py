"""DuckDB reference queries for the ``reports`` jobs."""

from starloom.plans.marts_sql import rounded_rollup
from starloom.plans.terms_sql import (
    BANDS,
    STORED_DIMENSIONS,
    TOTALS,
    is_latest,
    rounded_mean,
)
from starloom.schemas import FLAT_COLUMNS

_DIMENSION_JOINS = " ".join(
    f"LEFT JOIN (SELECT *, true AS has_{key} FROM {table}) USING ({key})"
    for table, key, _ in STORED_DIMENSIONS
)
_MISSING_DIMENSION_COUNT = " + ".join(
    f"(has_{key} IS NULL)::INT" for _, key, _ in STORED_DIMENSIONS
)
_DENORMALIZED_FACTS = f"""(
    SELECT *, country_name AS country, {_MISSING_DIMENSION_COUNT} AS missing_dimensions, {BANDS}
    FROM stored_facts {_DIMENSION_JOINS})"""
_OUTCOME_MEASURES = (
    f"count(*) AS facts, {TOTALS}, {rounded_mean('survival_rate')} AS avg_survival_rate"
)
_CUBE_COLUMNS = "region, education_level, obesity_category, screening_category"

FLAT_FACTS = f"SELECT fact_id, year, {', '.join(FLAT_COLUMNS)}, missing_dimensions FROM {_DENORMALIZED_FACTS}"

CUBE_WITH_LEVELS = f"""
    SELECT grouping({_CUBE_COLUMNS})::INT AS level, {_CUBE_COLUMNS}, {_OUTCOME_MEASURES}
    FROM {_DENORMALIZED_FACTS} WHERE missing_dimensions = 0 GROUP BY CUBE ({_CUBE_COLUMNS})"""

ROLLUP_FOR_YEARS = " UNION ALL ".join(
    f"SELECT {year} AS year, * FROM ({rounded_rollup(f'FROM {_DENORMALIZED_FACTS} WHERE has_country_id AND year = {year}', True)})"
    for year in (2022, 2023)
)

YEAR_OVER_YEAR = f"""
    WITH years AS (
        SELECT country_name, year, {_OUTCOME_MEASURES}
        FROM {_DENORMALIZED_FACTS} WHERE country_name IS NOT NULL AND year IS NOT NULL GROUP BY country_name, year)
    SELECT this.*, this.total_cases - earlier.total_cases AS cases_change,
           this.total_deaths - earlier.total_deaths AS deaths_change,
           this.avg_survival_rate - earlier.avg_survival_rate AS survival_change
    FROM years AS this
    LEFT JOIN years AS earlier ON earlier.country_name = this.country_name AND earlier.year = this.year - 1"""

SURVIVAL_CROSSTAB = f"""
    SELECT region, year,
           count(*) FILTER (band = 'Temprana') AS facts_temprana,
           count(*) FILTER (band = 'Media') AS facts_media,
           count(*) FILTER (band = 'Tardía') AS facts_tardia,
           {rounded_mean("if(band = 'Temprana', survival_rate, NULL)")} AS survival_temprana,
           {rounded_mean("if(band = 'Media', survival_rate, NULL)")} AS survival_media,
           {rounded_mean("if(band = 'Tardía', survival_rate, NULL)")} AS survival_tardia
    FROM (SELECT *, diagnosis_age_category AS band FROM {_DENORMALIZED_FACTS} WHERE has_country_id) GROUP BY region, year"""

FACTS_IN_CELL = f"""
    SELECT fact_id, year, country_name, hdi_category, education_level, obesity_rate, smoking_rate,
           breast_cancer_cases, breast_cancer_deaths, cases_per_100k, mortality_rate
    FROM {_DENORMALIZED_FACTS}
    WHERE has_demo_id AND region = 'Europe' AND obesity_rate > 25 AND smoking_rate > 20 AND smoking_rate <= 30"""

TOTALS_AS_OF = " UNION ALL ".join(
    f"""
    SELECT DATE '{cutoff}' AS as_of, coalesce(year, 2023) AS year, region, count(*) AS reports, {TOTALS}
    FROM (FROM stat_revisions WHERE received_at < TIMESTAMP '{cutoff}' QUALIFY {is_latest("fact_id")})
    WHERE NOT withdrawn GROUP BY 2, 3"""
    for cutoff in ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")
)
