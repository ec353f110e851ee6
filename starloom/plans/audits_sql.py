"""DuckDB reference queries for the ``audits`` jobs."""

from starloom.plans.star_sql import FACTS_V1, FACTS_V2
from starloom.plans.terms_sql import COUNTRY_ATTRIBUTES, FACTORS, names, present

_JOIN_COLUMNS_IN_FILE_ORDER = f"country, screening_rate, median_age, healthcare_expenditure, {FACTORS}, access_to_care, education_level"
_V2_JOIN_COLUMNS = "country, median_age, education_level, obesity_rate, smoking_rate, healthcare_expenditure, screening_rate"
_NULL_COLUMNS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in names(_JOIN_COLUMNS_IN_FILE_ORDER)
)
_VARYING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) OVER country > 1, '{name}', NULL)"
    for name in names(COUNTRY_ATTRIBUTES)
)


def _totals_by_country(facts_query: str) -> str:
    return f"""(
        SELECT country_name AS country, count(*) AS facts, sum(breast_cancer_cases)::BIGINT AS cases
        FROM ({facts_query}) GROUP BY country_name)"""


def _count_rate_mismatches(
    rate: str, multiplier: int, numerator: str, denominator: str
) -> str:
    scaled_error = f"({rate} * 100)::HUGEINT * {denominator} - {multiplier * 100}::HUGEINT * {numerator}"
    return (
        f"count(*) FILTER ({denominator} > 0 AND abs({scaled_error}) > {denominator})"
    )


DROPPED_ROWS = f"""
    SELECT concat_ws(',', {_NULL_COLUMNS}) AS null_columns, count(*) AS row_count,
           sum(breast_cancer_cases)::BIGINT AS lost_cases, sum(breast_cancer_deaths)::BIGINT AS lost_deaths,
           NOT ({present(_V2_JOIN_COLUMNS)}) AS dropped_in_v2
    FROM health_stats WHERE null_columns <> '' GROUP BY ALL"""

FAN_OUT_BY_COUNTRY = f"""
    SELECT country, staged.facts AS staged_rows, coalesce(staged.cases, 0) AS staged_cases,
           coalesce(v1.facts, 0) AS v1_facts, coalesce(v1.cases, 0) AS v1_cases,
           coalesce(v2.facts, 0) AS v2_facts, coalesce(v2.cases, 0) AS v2_cases
    FROM {_totals_by_country("SELECT *, country AS country_name FROM health_stats WHERE country IS NOT NULL")} AS staged
    LEFT JOIN {_totals_by_country(FACTS_V1)} AS v1 USING (country)
    LEFT JOIN {_totals_by_country(FACTS_V2)} AS v2 USING (country)"""

COUNTRY_CONFLICTS = f"""
    SELECT *, count(*) OVER country AS variants, row_count = max(row_count) OVER country AS is_commonest,
           concat_ws(',', {_VARYING_COLUMNS}) AS differing_columns
    FROM (SELECT country, {COUNTRY_ATTRIBUTES}, count(*) AS row_count FROM health_stats WHERE country IS NOT NULL GROUP BY ALL)
    WINDOW country AS (PARTITION BY country)
    QUALIFY variants > 1"""

REPEATED_REPORTS = (
    "SELECT *, count(*) AS copies FROM health_stats GROUP BY ALL HAVING copies > 1"
)

RATE_CONSISTENCY = f"""
    SELECT country, count(*) AS reports,
           {_count_rate_mismatches("cases_per_100k", 100_000, "breast_cancer_cases", "women_population")} AS wrong_incidence,
           {_count_rate_mismatches("deaths_per_100k", 100_000, "breast_cancer_deaths", "women_population")} AS wrong_death_rate,
           {_count_rate_mismatches("mortality_rate", 100, "breast_cancer_deaths", "breast_cancer_cases")} AS wrong_mortality,
           count(*) FILTER (breast_cancer_deaths > breast_cancer_cases) AS deaths_above_cases
    FROM health_stats GROUP BY country"""
