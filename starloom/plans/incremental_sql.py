"""DuckDB reference query for the ``incremental`` refresh, written as a full recompute over all facts."""

from starloom.plans.maintenance_sql import STANDING_REVISIONS
from starloom.plans.marts_sql import rounded_rollup

_CURRENT_FACTS = f"""
    SELECT * FROM stored_facts JOIN stored_country USING (country_id) ANTI JOIN stat_revisions USING (fact_id)
    UNION ALL BY NAME
    ({STANDING_REVISIONS})"""

REFRESHED_ROLLUP = rounded_rollup(_CURRENT_FACTS, with_level=True)
