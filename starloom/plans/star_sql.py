"""DuckDB reference queries for the expected output of the ``star`` jobs."""

from starloom.plans.terms_sql import (
    DEMOGRAPHICS,
    COUNTRY_ATTRIBUTES,
    FACTORS,
    HEALTHCARE,
    MEASURES,
    row_number_by,
    present,
)


def _dimension_query(key: str, columns: str, source: str) -> str:
    return f"SELECT {row_number_by(columns)} AS {key}, * FROM (SELECT DISTINCT {columns} FROM {source})"


def _country_descriptions_query(staged: str) -> str:
    source = f"(SELECT *, country AS country_name FROM {staged})"
    return _dimension_query("country_id", f"country_name, {COUNTRY_ATTRIBUTES}", source)


def _countries_query(staged: str) -> str:
    return f"""
        SELECT {row_number_by("country_name")} AS country_id, * EXCLUDE (country_id)
        FROM (SELECT * FROM ({_country_descriptions_query(staged)})
              WHERE country_name IS NOT NULL
              QUALIFY country_id = min(country_id) OVER (PARTITION BY country_name))"""


def _facts_query(
    staged: str, country_query: str, factor_join_keys: str, healthcare_join_keys: str
) -> str:
    natural_keys = (
        f"country, {DEMOGRAPHICS}, {factor_join_keys}, {healthcare_join_keys}"
    )
    return f"""
        SELECT country_id, demo_id, factor_id, healthcare_id, 2023 AS year,
               country_name, {COUNTRY_ATTRIBUTES}, {DEMOGRAPHICS}, {FACTORS}, {HEALTHCARE}, {MEASURES}
        FROM (SELECT country AS country_name, {natural_keys}, {MEASURES} FROM {staged} WHERE {present(natural_keys)})
        NATURAL JOIN ({country_query})
        NATURAL JOIN ({_dimension_query("demo_id", DEMOGRAPHICS, staged)})
        NATURAL JOIN ({_dimension_query("factor_id", FACTORS, staged)})
        NATURAL JOIN ({_dimension_query("healthcare_id", HEALTHCARE, staged)})"""


def facts_v1(staged: str) -> str:
    """Build the query for a staged table's denormalised version 1 facts, omitting the nondeterministic fact ids."""
    return _facts_query(
        staged, _country_descriptions_query(staged), FACTORS, HEALTHCARE
    )


def facts_v2(staged: str) -> str:
    """Build the query for a staged table's denormalised version 2 facts, omitting the nondeterministic fact ids."""
    return _facts_query(
        staged,
        _countries_query(staged),
        "obesity_rate, smoking_rate",
        "healthcare_expenditure, screening_rate",
    )


FACTS_V1 = facts_v1("health_stats")
FACTS_V2 = facts_v2("health_stats")
COUNTRY_DESCRIPTIONS = _country_descriptions_query("health_stats")
COUNTRIES = _countries_query("health_stats")
DEMOGRAPHIC_MEMBERS = _dimension_query("demo_id", DEMOGRAPHICS, "health_stats")
FACTOR_MEMBERS = _dimension_query("factor_id", FACTORS, "health_stats")
HEALTHCARE_MEMBERS = _dimension_query("healthcare_id", HEALTHCARE, "health_stats")

TABLE_SIZES_V2 = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in (
        ("dim_country", COUNTRIES),
        ("dim_demographics", DEMOGRAPHIC_MEMBERS),
        ("dim_health_factors", FACTOR_MEMBERS),
        ("dim_healthcare", HEALTHCARE_MEMBERS),
        ("fact_breast_cancer", FACTS_V2),
    )
)
