"""DuckDB reference queries for the ``maintenance`` jobs, assuming they start from the stored star schema."""

from starloom.plans.terms_sql import (
    DEMOGRAPHICS,
    COUNTRY_ATTRIBUTES,
    FACTORS,
    HEALTHCARE,
    MEASURES,
    STORED_DIMENSIONS,
    TOTALS,
    is_latest,
    row_number_by,
    present,
)

_COUNTRY_REPORTS = """(
    SELECT *, country AS country_name, issued_at::DATE AS day
    FROM stat_revisions WHERE NOT withdrawn AND country IS NOT NULL)"""

STANDING_REVISIONS = f"""
    SELECT * REPLACE (coalesce(year, 2023) AS year) FROM stat_revisions
    QUALIFY {is_latest("fact_id")} AND NOT withdrawn"""

EXTENDED_HEALTHCARE = f"""
    SELECT healthcare_id, healthcare_id AS stored_id, {HEALTHCARE} FROM stored_healthcare
    UNION ALL
    SELECT (SELECT coalesce(max(healthcare_id), 0) FROM stored_healthcare) + {row_number_by(HEALTHCARE)}, NULL, *
    FROM (SELECT {HEALTHCARE} FROM health_stats EXCEPT SELECT {HEALTHCARE} FROM stored_healthcare)"""

UPSERTED_COUNTRIES = f"""
    WITH newest AS (SELECT country_name, {COUNTRY_ATTRIBUTES} FROM {_COUNTRY_REPORTS} QUALIFY {is_latest("country")}),
    stored AS (SELECT country_id, country_name, ({COUNTRY_ATTRIBUTES}) AS description FROM stored_country)
    SELECT country_id, country_id AS stored_id, country_name, {COUNTRY_ATTRIBUTES},
           if(description IS DISTINCT FROM ({COUNTRY_ATTRIBUTES}), 'updated', 'unchanged') AS action
    FROM stored JOIN newest USING (country_name)
    UNION ALL
    SELECT country_id, *, 'unchanged' FROM stored_country ANTI JOIN newest USING (country_name)
    UNION ALL
    SELECT (SELECT coalesce(max(country_id), 0) FROM stored) + {row_number_by("country_name")}, NULL, *, 'inserted'
    FROM newest ANTI JOIN stored USING (country_name)"""

COUNTRY_HISTORY = f"""
    WITH days AS (FROM {_COUNTRY_REPORTS} QUALIFY {is_latest("country, day")}),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY country ORDER BY day)
                - row_number() OVER (PARTITION BY country, {COUNTRY_ATTRIBUTES} ORDER BY day) AS island
        FROM days),
    runs AS (SELECT country_name, {COUNTRY_ATTRIBUTES}, island, min(day) AS valid_from FROM islands GROUP BY ALL)
    SELECT country_name, (row_number() OVER by_time)::INT AS version, {COUNTRY_ATTRIBUTES},
           valid_from, lead(valid_from) OVER by_time AS valid_to
    FROM runs WINDOW by_time AS (PARTITION BY country_name ORDER BY valid_from)"""

RETIRED_MEMBERS = " UNION ALL ".join(f"""
    SELECT '{table}' AS dimension, *, (SELECT count(*) FROM stored_facts WHERE {key} = retired_id) AS facts_moved
    FROM (SELECT {key} AS retired_id, min({key}) OVER (PARTITION BY {columns}) AS surviving_id FROM {table})
    WHERE retired_id > surviving_id""" for table, key, columns in STORED_DIMENSIONS)

PLACEHOLDER_MEMBERS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dimension, {key} AS member_id, count(*) AS facts
    FROM stored_facts ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table, key, _ in STORED_DIMENSIONS
)

RENUMBERED_FACTS = f"""
    SELECT {row_number_by(f"year, fact_id, country_id, demo_id, factor_id, healthcare_id, {MEASURES}")} AS new_fact_id, *
    FROM (SELECT DISTINCT * FROM stored_facts)"""

TOTALS_WITH_NEW_YEAR = f"""
    SELECT year, region, count(*) AS facts, {TOTALS}
    FROM (SELECT * FROM stored_facts LEFT JOIN stored_country USING (country_id) WHERE year IS DISTINCT FROM 2023
          UNION ALL BY NAME
          SELECT *, 2023 AS year FROM health_stats
          WHERE {present(f"country, {DEMOGRAPHICS}, {FACTORS}, {HEALTHCARE}")})
    GROUP BY year, region"""

MERGED_MEASURES = f"""
    SELECT fact_id, year, {MEASURES}, 'kept' AS action FROM stored_facts ANTI JOIN stat_revisions USING (fact_id)
    UNION ALL
    SELECT fact_id, year, {MEASURES}, if(fact_id IN (SELECT fact_id FROM stored_facts), 'updated', 'inserted')
    FROM ({STANDING_REVISIONS})"""
