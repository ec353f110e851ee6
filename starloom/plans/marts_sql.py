"""DuckDB reference queries for the ``marts`` jobs, which build every fact row and aggregate the rows directly."""

from starloom.plans.star_sql import FACTS_V1, FACTS_V2
from starloom.plans.terms_sql import BANDS, TOTALS, mean, rounded_mean

_BANDED_V1 = f"(SELECT *, {BANDS} FROM ({FACTS_V1}))"
_BANDED_V2 = f"(SELECT *, {BANDS} FROM ({FACTS_V2}))"
_AVG_INCIDENCE = f"{rounded_mean('cases_per_100k', 7)} AS avg_incidence"
_AVG_MORTALITY = f"{rounded_mean('mortality_rate')} AS avg_mortality"
_AVG_SURVIVAL = f"{rounded_mean('survival_rate')} AS avg_survival_rate"


def rounded_rollup(facts_sql: str, with_level: bool = False) -> str:
    level_expr = "grouping(region, hdi_category)::INT AS level," if with_level else ""
    return f"""
        SELECT {level_expr} region, hdi_category, count(*) AS countries, {TOTALS},
               {rounded_mean("mortality_rate")} AS avg_mortality_rate
        FROM ({facts_sql}) GROUP BY ROLLUP (region, hdi_category)"""


def unrounded_rollup(facts_sql: str) -> str:
    return f"""
        SELECT * RENAME (total_cases AS casos_totales, total_deaths AS muertes_totales)
        FROM (SELECT region, hdi_category, count(*) AS total_paises, {TOTALS},
                     {mean("mortality_rate")} AS tasa_mortalidad_promedio
              FROM ({facts_sql}) GROUP BY ROLLUP (region, hdi_category))"""


MORTALITY_ROLLUP = rounded_rollup(FACTS_V1)

RISK_FACTORS_CUBE = f"""
    SELECT region, education_level, obesity_category, smoking_category,
           count(*) AS countries, {_AVG_INCIDENCE}, {_AVG_MORTALITY}
    FROM {_BANDED_V1} GROUP BY CUBE (1, 2, 3, 4)"""

HEALTHCARE_ANALYSIS = f"""
    SELECT region, hdi_category, screening_category, expenditure_category,
           count(*) AS countries, {_AVG_SURVIVAL}, {_AVG_INCIDENCE}
    FROM {_BANDED_V1} GROUP BY GROUPING SETS (1, 2, 3, 4, (1, 2), (1, 3), (2, 4))"""

AGE_SURVIVAL_ANALYSIS = f"""
    SELECT region, hdi_category, diagnosis_age_category,
           count(*) AS countries, {_AVG_SURVIVAL}, {_AVG_INCIDENCE}, {_AVG_MORTALITY}
    FROM {_BANDED_V1} GROUP BY GROUPING SETS (1, 2, 3, (1, 2), (1, 3), (2, 3))"""

MORTALITY_ANALYSIS = unrounded_rollup(FACTS_V2)

RISK_FACTOR_ANALYSIS = f"""
    SELECT obesidad, tabaquismo, {mean("cases_per_100k")} AS incidencia, {mean("mortality_rate")} AS mortalidad
    FROM {_BANDED_V2} GROUP BY CUBE (1, 2)"""

OVERVIEW = f"""
    SELECT region, hdi_category, count(*) AS countries, {mean("mortality_rate")} AS avg_mortality
    FROM {_BANDED_V2} GROUP BY CUBE (1, 2)"""

BASE_SUMMARY = f"""
    SELECT region, hdi_category, education_level,
           obesity_category, smoking_category, screening_category, expenditure_category, diagnosis_age_category,
           count(*) AS facts, {TOTALS},
           sum(cases_per_100k)::DECIMAL(28,2) AS incidence_sum, count(cases_per_100k) AS incidence_count,
           sum(mortality_rate)::DECIMAL(28,2) AS mortality_sum, count(mortality_rate) AS mortality_count,
           sum(survival_rate)::DECIMAL(28,2) AS survival_sum, count(survival_rate) AS survival_count
    FROM {_BANDED_V1} GROUP BY ALL"""

BANDED_ROWS = f"""
    SELECT country, obesity_rate, smoking_rate, screening_rate, healthcare_expenditure, average_diagnosis_age, {BANDS}
    FROM health_stats"""
