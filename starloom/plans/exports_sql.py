"""DuckDB reference queries for the ``exports`` jobs."""

from starloom.plans.ingest_sql import RECORDS_BY_NAME
from starloom.plans.terms_sql import names, row_number_by, present

# Regions ordered by code, starting at 1.
_REGIONS = "['NORTH AMERICA', 'EUROPE', 'ASIA', 'SOUTH AMERICA', 'AFRICA', 'OCEANIA']"
_DOUBLE_COLUMNS = "urbanization_rate, gdp_per_capita, access_to_care, healthcare_expenditure, survival_rate"
_POPULATION_COLUMNS = (
    "healthcare_expenditure, survival_rate, breast_cancer_cases, breast_cancer_deaths"
)
_NAN_TO_NULL = ", ".join(
    f"if(isnan({column}), NULL, {column}) AS {column}"
    for column in names(_DOUBLE_COLUMNS)
)
_NORMALIZED_REGION = "translate(trim(region, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def _region_code(region_expr: str) -> str:
    return f"coalesce(list_position({_REGIONS}, {region_expr}), 0)"


CLEAN_ROWS = f"""
    SELECT {row_number_by("line_no")} - 1 AS row_index, * REPLACE ({_NAN_TO_NULL}, {_region_code("region")} AS region)
    FROM clean_stats"""

PERSON_FRAME = f"SELECT row_index, access_to_care, education_level FROM ({CLEAN_ROWS})"
REGION_FRAME = (
    f"SELECT row_index, region, urbanization_rate, gdp_per_capita FROM ({CLEAN_ROWS})"
)
POPULATION_FRAME = f"SELECT row_index, {_POPULATION_COLUMNS} FROM ({CLEAN_ROWS})"

REGION_EXPORT = f"""
    SELECT {row_number_by("file_id, line_no")} - 1 AS row_index, {_region_code("region")} AS region,
           urbanization_rate, gdp_per_capita
    FROM ({RECORDS_BY_NAME})"""

REGION_STAR_VALUES = f"""
    SELECT access_to_care, education_level, region::VARCHAR AS region, urbanization_rate, gdp_per_capita, {_POPULATION_COLUMNS}
    FROM ({CLEAN_ROWS})
    WHERE {present(_DOUBLE_COLUMNS)} AND {present(_POPULATION_COLUMNS)} AND length(education_level) <= 255"""

REGION_CODE_USAGE = f"""
    SELECT region, count(*) AS row_count, {_region_code("region")} AS region_code, {_region_code(_NORMALIZED_REGION)} AS tidied_code
    FROM clean_stats GROUP BY region"""
