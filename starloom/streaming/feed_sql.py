"""DuckDB reference queries for the results of the ``feed`` jobs after the entire feed is processed."""

from starloom.plans.maintenance_sql import STANDING_REVISIONS
from starloom.plans.marts_sql import rounded_rollup
from starloom.plans.terms_sql import (
    DEMOGRAPHICS,
    FACTORS,
    HEALTHCARE,
    MEASURES,
    names,
    present,
)

_REVISIONS = (
    "(SELECT DISTINCT *, country AS country_name FROM stat_revisions) AS revisions"
)
_FACTORS_JOIN_CONDITION = " AND ".join(
    f"stored_factors.{name} IS NOT DISTINCT FROM revisions.{name}"
    for name in names(FACTORS)
)


def _build_lookup_join(table: str, key: str, columns: str) -> str:
    return f"LEFT JOIN (SELECT {columns}, min({key}) AS {key} FROM {table} GROUP BY ALL) USING ({columns})"


CURRENT_REPORTS = f"""
    SELECT fact_id, revision_id, * EXCLUDE (fact_id, revision_id, issued_at, received_at, withdrawn)
    FROM ({STANDING_REVISIONS})"""

MORTALITY_ROLLUP = rounded_rollup(STANDING_REVISIONS, with_level=True)

# Surrogate keys are excluded because they depend on micro-batch boundaries.
ADDED_FACTOR_MEMBERS = f"""
    SELECT {FACTORS}, min(received_at)::DATE AS first_received_day, count(*) AS revisions
    FROM {_REVISIONS} ANTI JOIN stored_factors ON {_FACTORS_JOIN_CONDITION}
    WHERE NOT withdrawn GROUP BY ALL"""

LINKED_REVISIONS = f"""
    SELECT revision_id, fact_id, country_id, demo_id, factor_id, healthcare_id, coalesce(year, 2023) AS year,
           {MEASURES}, {present("country_id, demo_id, factor_id, healthcare_id")} AS resolved
    FROM {_REVISIONS}
    {_build_lookup_join("stored_country", "country_id", "country_name")}
    {_build_lookup_join("stored_demographics", "demo_id", DEMOGRAPHICS)}
    {_build_lookup_join("stored_factors", "factor_id", FACTORS)}
    {_build_lookup_join("stored_healthcare", "healthcare_id", HEALTHCARE)}
    WHERE NOT withdrawn"""

DAILY_LATENESS = f"""
    SELECT issued_at::DATE AS issue_day, region, count(*) AS revisions, count(*) FILTER (withdrawn) AS withdrawals,
           count(*) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS late_revisions,
           max(epoch_us(received_at) - epoch_us(issued_at)) / 1000000 AS max_delay_seconds
    FROM {_REVISIONS} GROUP BY ALL"""
