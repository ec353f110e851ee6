"""DuckDB reference queries for the expected ``drills`` results when the warehouse recovers correctly."""

from starloom.plans import exports_sql, star_sql
from starloom.plans.terms_sql import DEMOGRAPHICS, FACTORS, HEALTHCARE

_BEFORE_AND_AFTER = " UNION ALL ".join(
    f"SELECT '{name}', (SELECT count(*) FROM {stored_table}), (SELECT count(*) FROM ({load_query}))"
    for name, stored_table, load_query in (
        ("dim_country", "stored_country", "SELECT DISTINCT country FROM named"),
        (
            "dim_demographics",
            "stored_demographics",
            f"SELECT DISTINCT {DEMOGRAPHICS} FROM named",
        ),
        (
            "dim_health_factors",
            "stored_factors",
            f"SELECT DISTINCT {FACTORS} FROM named",
        ),
        (
            "dim_healthcare",
            "stored_healthcare",
            f"SELECT DISTINCT {HEALTHCARE} FROM named",
        ),
        ("fact", "stored_facts", star_sql.facts_v2("named")),
    )
)

VISIBLE_ROWS_PER_ATTEMPT = f"""
    WITH named AS (FROM health_stats WHERE country IS NOT NULL),
    sizes(table_name, stored_rows, loaded_rows) AS ({_BEFORE_AND_AFTER}),
    attempts AS (
        SELECT 1 AS attempt, NOT EXISTS (FROM health_stats WHERE country IS NULL) AS committed, * FROM sizes
        UNION ALL
        SELECT 2, true, * FROM sizes)
    SELECT attempt, table_name, committed, if(committed, loaded_rows, stored_rows) AS visible_rows FROM attempts"""

_STAR_TABLE_QUERIES = {
    "dim_country": star_sql.COUNTRY_DESCRIPTIONS,
    "dim_demographics": star_sql.DEMOGRAPHIC_MEMBERS,
    "dim_health_factors": star_sql.FACTOR_MEMBERS,
    "dim_healthcare": star_sql.HEALTHCARE_MEMBERS,
    "fact": star_sql.FACTS_V1,
}

IDS_AFTER_RESTART = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS distinct_ids, count(*) AS max_id FROM ({query})"
    for name, query in _STAR_TABLE_QUERIES.items()
)

ROWS_AFTER_RECLAIMING = " UNION ALL ".join(
    f"""
    SELECT 'cleaned' AS stage, '{name}' AS table_name, count(*) AS visible_rows, count(*) AS rows_on_disk FROM ({query})
    UNION ALL SELECT 'dropped', '{name}', 0, 0"""
    for name, query in _STAR_TABLE_QUERIES.items()
)

REGIONS_PER_EXPORT = " UNION ALL ".join(
    f"""
    SELECT {run} AS run, region, count(*) AS row_count, min(row_index) AS first_index, max(row_index) AS last_index
    FROM ({query}) GROUP BY region"""
    for run, query in enumerate(
        [exports_sql.REGION_FRAME, exports_sql.REGION_EXPORT], start=1
    )
)
