"""DuckDB reference queries for the ``builds`` jobs."""

from starloom.plans.ingest_sql import accepted_records
from starloom.plans.marts_sql import rounded_rollup, unrounded_rollup
from starloom.plans.star_sql import facts_v1, facts_v2

MORTALITY_MART_V1 = f"WITH staged AS ({accepted_records('accepted_v1')}) {rounded_rollup(facts_v1('staged'))}"
MORTALITY_MART_V2 = f"WITH staged AS ({accepted_records('accepted_v2')}) {unrounded_rollup(facts_v2('staged'))}"
