"""Column lists, bucketing expressions and arithmetic shared by the DuckDB reference queries.

These are deliberately redefined rather than imported from the Spark code, so that a bug there
cannot affect both the actual and expected results of a test.
"""

COUNTRY_ATTRIBUTES = "region, hdi_category, urbanization_rate, gdp_per_capita"
DEMOGRAPHICS = "median_age, education_level"
FACTORS = "obesity_rate, smoking_rate, alcohol_consumption, physical_activity_rate, family_history_rate, breastfeeding_rate"
HEALTHCARE = "healthcare_expenditure, screening_rate, access_to_care"
MEASURES = (
    "population, women_population, breast_cancer_cases, breast_cancer_deaths, cases_per_100k, deaths_per_100k, "
    "mortality_rate, average_diagnosis_age, survival_rate"
)

# (table name, surrogate key, attribute columns) for each stored dimension.
STORED_DIMENSIONS = (
    ("stored_country", "country_id", f"country_name, {COUNTRY_ATTRIBUTES}"),
    ("stored_demographics", "demo_id", DEMOGRAPHICS),
    ("stored_factors", "factor_id", FACTORS),
    ("stored_healthcare", "healthcare_id", HEALTHCARE),
)

# Bucket thresholds and labels used by the marts.
BANDS = """
    if(obesity_rate > 25, 'Alta', if(obesity_rate > 15, 'Media', 'Baja')) AS obesity_category,
    if(smoking_rate > 30, 'Alta', if(smoking_rate > 20, 'Media', 'Baja')) AS smoking_category,
    if(screening_rate > 60, 'Alta', if(screening_rate > 30, 'Media', 'Baja')) AS screening_category,
    if(healthcare_expenditure > 5000, 'Alto', if(healthcare_expenditure > 2000, 'Medio', 'Bajo'))
        AS expenditure_category,
    if(average_diagnosis_age < 50, 'Temprana', if(average_diagnosis_age < 60, 'Media', 'Tardía'))
        AS diagnosis_age_category,
    if(obesity_rate > 25, 'Alta', 'Normal') AS obesidad,
    if(smoking_rate > 30, 'Alta', 'Normal') AS tabaquismo"""

TOTALS = "sum(breast_cancer_cases)::BIGINT AS total_cases, sum(breast_cancer_deaths)::BIGINT AS total_deaths"


def names(columns: str) -> list[str]:
    return columns.split(", ")


def present(columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in names(columns))


def row_number_by(columns: str) -> str:
    """Build a ``row_number()`` expression ordered by the given columns, ascending with nulls first."""
    order_by = ", ".join(f"{column} NULLS FIRST" for column in names(columns))
    return f"row_number() OVER (ORDER BY {order_by})"


def is_latest(partition_by: str) -> str:
    """Build a predicate that selects the latest revision in each window partition."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY issued_at DESC, revision_id DESC) = 1"


def rounded_hundredths(hundredths: str, divisor: str, precision: int) -> str:
    """Build SQL to divide hundredths by a positive integer, rounding half away from zero without floating point."""
    rounded = (
        f"sign({hundredths}) * ((2 * abs({hundredths}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({rounded})::DECIMAL(30,0) * 0.01)::DECIMAL({precision},2)"


def rounded_mean(column: str, precision: int = 5) -> str:
    return rounded_hundredths(
        f"sum(({column} * 100)::BIGINT)", f"count({column})", precision
    )


def mean(column: str) -> str:
    return f"sum({column})::DOUBLE / count({column})"
