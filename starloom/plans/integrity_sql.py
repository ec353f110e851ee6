"""DuckDB reference queries for the ``integrity`` jobs."""

from starloom.plans.exports_sql import CLEAN_ROWS
from starloom.plans.terms_sql import MEASURES, STORED_DIMENSIONS, names

_STORED_TABLES = (
    (
        "stored_facts",
        "fact_id",
        f"country_id, demo_id, factor_id, healthcare_id, year, {MEASURES}",
    ),
    *STORED_DIMENSIONS,
)
_TEXT_COLUMNS = ("country_name", "region", "hdi_category", "education_level")
_NOT_NULL_RULES = (
    ("stored_country", "stored_country", "country_name"),
    ("stored_facts", "stored_facts", "year"),
    (
        "clean_stats",
        f"({CLEAN_ROWS})",
        "urbanization_rate, gdp_per_capita, access_to_care, education_level, healthcare_expenditure, survival_rate, "
        "breast_cancer_cases, breast_cancer_deaths",
    ),
)


def _column_statistics(table: str, column: str) -> str:
    numeric_expr, text_expr = (
        ("NULL", column) if column in _TEXT_COLUMNS else (column, "NULL::VARCHAR")
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               min({numeric_expr})::DECIMAL(21,2) AS min_value, max({numeric_expr})::DECIMAL(21,2) AS max_value,
               max(length({text_expr}))::INT AS max_length
        FROM {table}"""


PRIMARY_KEY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
           count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
           count(DISTINCT {key}) FILTER (versions > 1) AS conflicting_keys,
           count({key}) - count(DISTINCT {key}) AS surplus_rows,
           null_keys + repeated_keys = 0 AS passed
    FROM (SELECT {key}, count(*) OVER same_key AS copies, count(DISTINCT ({columns})) OVER same_key AS versions
          FROM {table} WINDOW same_key AS (PARTITION BY {key}))"""
    for table, key, columns in _STORED_TABLES
)

DANGLING_IDS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, {key} AS missing_id, count(*) AS facts, min(fact_id) AS first_fact_id
    FROM stored_facts ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table, key, _ in STORED_DIMENSIONS
)

UNUSED_MEMBERS = " UNION ALL ".join(
    f"SELECT '{table}' AS dimension, {key} AS member_id FROM {table} ANTI JOIN stored_facts USING ({key})"
    for table, key, _ in STORED_DIMENSIONS
)

NOT_NULL_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows, null_rows = 0 AS passed
    FROM {source}"""
    for table, source, columns in _NOT_NULL_RULES
    for column in names(columns)
)

TABLE_STATISTICS = " UNION ALL ".join(
    _column_statistics(table, column)
    for table, key, columns in _STORED_TABLES
    for column in (key, *names(columns))
)
