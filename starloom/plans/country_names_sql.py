"""DuckDB reference query for ``country_names.conform_names``."""

CONFORMED_NAMES = """
    SELECT country, row_count,
           first(country) OVER (PARTITION BY folded ORDER BY row_count DESC, country) AS standard_name,
           count(*) OVER (PARTITION BY folded) AS spellings
    FROM (SELECT country, lower(nfc_normalize(trim(country, ' '))) AS folded, count(*) AS row_count
          FROM health_stats WHERE country IS NOT NULL GROUP BY country)"""
