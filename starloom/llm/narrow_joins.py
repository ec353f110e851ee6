"""Join narrow per-document tables to the texts, avoiding a shuffle of the texts where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starloom.operators.lookups import join_lookup

# This many rows of up to three numeric columns take about 200 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000


def join_narrow(
    texts: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join the materialised ``lookup`` table if it is within the row limit; otherwise shuffle both sides."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return texts.join(broadcast(lookup), on, how)
    return join_lookup(texts, lookup, on, how)
