"""DuckDB reference queries for the ``analyses`` jobs."""

from starloom.plans.terms_sql import (
    BANDS,
    FACTORS,
    HEALTHCARE,
    TOTALS,
    names,
    present,
    rounded_hundredths,
    rounded_mean,
)

_LEVEL = "grouping(region, hdi_category)::INT AS level"

CORRECTED_MORTALITY_ROLLUP = f"""
    SELECT {_LEVEL}, region, hdi_category, count(*) AS reports, count(DISTINCT country) AS countries, {TOTALS},
           100 * sum(breast_cancer_deaths) FILTER (has_counts)
               / nullif(sum(breast_cancer_cases) FILTER (has_counts), 0) AS pooled_mortality,
           100000 * sum(breast_cancer_cases) FILTER (has_women)
               / sum(women_population) FILTER (has_women) AS pooled_incidence
    FROM (SELECT DISTINCT *, {present("breast_cancer_cases, breast_cancer_deaths")} AS has_counts,
                 breast_cancer_cases IS NOT NULL AND women_population > 0 AS has_women
          FROM health_stats)
    GROUP BY ROLLUP (region, hdi_category)"""

TOP_COUNTRIES_BY_REGION = f"""
    SELECT region, country, (rank() OVER (PARTITION BY region ORDER BY death_rate DESC))::INT AS place,
           deaths::BIGINT AS total_deaths, women::BIGINT AS women, death_rate,
           deaths / nullif(sum(deaths) OVER (PARTITION BY region), 0) AS share_of_region
    FROM (SELECT region, country, sum(breast_cancer_deaths) AS deaths, sum(women_population) AS women,
                 {rounded_hundredths("deaths * 10000000", "women", 20)} AS death_rate
          FROM health_stats WHERE {present("country, region, breast_cancer_deaths")} AND women_population > 0
          GROUP BY region, country)
    QUALIFY place <= 5"""

STANDARDISED_MORTALITY = f"""
    SELECT country, {TOTALS}, sum(breast_cancer_cases * fatality) AS expected_deaths,
           total_deaths / nullif(expected_deaths, 0) AS ratio,
           (total_deaths - expected_deaths)
               / nullif(sqrt(sum(breast_cancer_cases * fatality * (1 - fatality))), 0) AS z_score
    FROM (SELECT *, sum(breast_cancer_deaths) OVER peers / greatest(sum(breast_cancer_cases) OVER peers, 1) AS fatality
          FROM (SELECT *, {BANDS} FROM health_stats)
          WHERE country IS NOT NULL AND breast_cancer_deaths >= 0 AND breast_cancer_deaths <= breast_cancer_cases
          WINDOW peers AS (PARTITION BY hdi_category, diagnosis_age_category))
    GROUP BY country"""

_CUBE_COLUMNS = "country, education_level, obesity_category, smoking_category, screening_category, expenditure_category"
ICEBERG_CUBE = f"""
    SELECT grouping({_CUBE_COLUMNS})::INT AS level, {_CUBE_COLUMNS},
           count(*) AS reports, {rounded_mean("cases_per_100k", 7)} AS avg_incidence
    FROM (SELECT *, {BANDS} FROM health_stats) GROUP BY CUBE ({_CUBE_COLUMNS})
    HAVING reports > 0 AND reports * 200 >= (SELECT count(*) FROM health_stats)"""

SURVIVAL_QUARTILES = f"""
    SELECT {_LEVEL}, region, hdi_category, count(*) AS reports,
           quantile_cont(survival_rate::DOUBLE, 0.25) AS q1,
           quantile_cont(survival_rate::DOUBLE, 0.5) AS median,
           quantile_cont(survival_rate::DOUBLE, 0.75) AS q3
    FROM health_stats WHERE survival_rate IS NOT NULL GROUP BY ROLLUP (region, hdi_category)"""

FACTOR_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{x}' AS driver, '{y}' AS outcome, count(*) AS pairs,
           if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL) AS correlation
    FROM health_stats WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in names(f"{FACTORS}, {HEALTHCARE}")
    for y in ("cases_per_100k", "mortality_rate", "survival_rate")
)

CLIPPED_MORTALITY = """
    WITH RECURSIVE remaining AS (
        SELECT 0 AS pass, region, mortality_rate, (mortality_rate * 100)::HUGEINT AS x
        FROM health_stats WHERE mortality_rate IS NOT NULL
        UNION ALL
        SELECT pass + 1, region, mortality_rate, x
        FROM (SELECT *, count(*) OVER own AS n, sum(x) OVER own AS total, sum(x * x) OVER own AS squares
              FROM remaining WHERE pass < 20 WINDOW own AS (PARTITION BY region))
        WHERE (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)),
    passes AS (
        SELECT region, pass, count(*) AS n, sum(x) / (100 * n) AS mean,
               min(mortality_rate) AS lowest, max(mortality_rate) AS highest
        FROM remaining GROUP BY region, pass)
    SELECT region, max(n) AS reports, min(n) AS kept, (count(DISTINCT n) - 1)::INT AS rounds,
           arg_max(mean, pass) AS clipped_mean, max(lowest) AS lowest, min(highest) AS highest
    FROM passes GROUP BY region"""
