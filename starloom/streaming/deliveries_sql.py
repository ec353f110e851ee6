"""DuckDB reference query for the result of ``deliveries.ingest_lines`` after all lines are ingested."""

from starloom.plans.ingest_sql import RECORDS_WITH_STATUS
from starloom.plans.terms_sql import TOTALS

TOTALS_PER_FILE = f"""
    SELECT file_id, count(*) FILTER (status = 'loaded') AS loaded,
           count(*) FILTER (status = 'quarantined') AS quarantined, {TOTALS}
    FROM ({RECORDS_WITH_STATUS}) GROUP BY file_id"""
