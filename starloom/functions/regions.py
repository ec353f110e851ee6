"""Numeric region codes for the cleaned export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

# Region names must match these keys exactly.
REGION_CODES = {
    "NORTH AMERICA": 1,
    "EUROPE": 2,
    "ASIA": 3,
    "SOUTH AMERICA": 4,
    "AFRICA": 5,
    "OCEANIA": 6,
}
UNKNOWN_REGION = 0


def region_code(region: Column | str) -> Column:
    """Look up a region's code. Nulls and spelling, case or whitespace variants map to ``UNKNOWN_REGION``."""
    code_map = map_from_arrays(
        lit(list(REGION_CODES)), lit(list(REGION_CODES.values()))
    )
    return coalesce(try_element_at(code_map, region), lit(UNKNOWN_REGION))
