"""DuckDB reference queries for the expected output of the ``upkeep`` jobs, starting from the stored star schema."""

from starloom.plans.maintenance_sql import STANDING_REVISIONS
from starloom.plans.terms_sql import (
    DEMOGRAPHICS,
    FACTORS,
    HEALTHCARE,
    MEASURES,
    STORED_DIMENSIONS,
    present,
)

_DIMENSION_NAMES = (
    "dim_country",
    "dim_demographics",
    "dim_health_factors",
    "dim_healthcare",
)
_TABLE_BY_KEY = {key: table for table, key, _ in STORED_DIMENSIONS}
_DIMENSION_ATTRIBUTES = ", ".join(columns for _, _, columns in STORED_DIMENSIONS)
# Foreign keys that must resolve for a fact to be counted in each table.
_REQUIRED_KEYS = {
    "fact": [],
    "mv_mortality_rollup": ["country_id"],
    "mv_age_survival_analysis": ["country_id"],
    "mv_risk_factors_cube": ["country_id", "demo_id", "factor_id"],
    "mv_healthcare_analysis": ["country_id", "healthcare_id"],
}


def _member_count_query(
    stage: int, name: str, table: str, key: str, columns: str
) -> str:
    subqueries = [
        f"SELECT {'DISTINCT' if stage > 1 else ''} {columns} FROM {table}",
        f"SELECT {key} FROM stored_facts WHERE {stage} > 2 AND {key} IS NOT NULL EXCEPT SELECT {key} FROM {table}",
        f"""SELECT {columns} FROM (SELECT *, country AS country_name FROM health_stats) WHERE {stage} > 3
            EXCEPT SELECT {columns} FROM {table} FULL JOIN (
                SELECT {key} FROM stored_facts WHERE {key} IS NOT NULL) USING ({key})""",
    ]
    total = " + ".join(
        f"(SELECT count(*) FROM ({subquery}))" for subquery in subqueries
    )
    return f"SELECT {stage} AS stage, '{name}' AS table_name, {total} AS row_count, NULL::BIGINT AS total_cases"


def _fact_totals_query(stage: int, name: str, keys: list[str]) -> str:
    predicate_template = (
        "{key} IS NOT NULL" if stage > 2 else "{key} IN (SELECT {key} FROM {table})"
    )
    predicates = (
        predicate_template.format(key=key, table=_TABLE_BY_KEY[key]) for key in keys
    )
    return f"""
    SELECT {stage}, '{name}', count(*), sum(breast_cancer_cases)::BIGINT FROM (
        SELECT breast_cancer_cases FROM stored_facts
        WHERE {" AND ".join([f"({stage} < 4 OR year IS DISTINCT FROM 2023)", *predicates])}
        UNION ALL
        SELECT breast_cancer_cases FROM health_stats
        WHERE {stage} = 4 AND {present(f"country, {DEMOGRAPHICS}, {FACTORS}, {HEALTHCARE}")})"""


SIZES_PER_STAGE = " UNION ALL ".join(
    statement
    for stage in range(1, 5)
    for statement in (
        *(
            _member_count_query(stage, name, *dimension)
            for name, dimension in zip(_DIMENSION_NAMES, STORED_DIMENSIONS)
        ),
        *(
            _fact_totals_query(stage, name, keys)
            for name, keys in _REQUIRED_KEYS.items()
        ),
    )
)

# Dimension keys are omitted because the surrogate keys assigned to new members are unspecified.
REVISED_FACTS = f"""
    SELECT fact_id, year, {_DIMENSION_ATTRIBUTES}, {MEASURES}, false AS revised
    FROM (FROM stored_facts ANTI JOIN stat_revisions USING (fact_id))
    {" ".join(f"LEFT JOIN {table} USING ({key})" for key, table in _TABLE_BY_KEY.items())}
    UNION ALL
    SELECT fact_id, year, {_DIMENSION_ATTRIBUTES}, {MEASURES}, true
    FROM (SELECT *, country AS country_name FROM ({STANDING_REVISIONS}))"""
