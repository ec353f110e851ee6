"""Exact-size random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rand

from starloom.operators.lookups import join_lookup
from starloom.storage import ScratchSpace


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement (all if it has fewer), adding its ``stratum_rows`` count.

    The sample consists of the rows with the smallest random values. Only rows below a threshold
    are ranked, about twice ``size`` regardless of the stratum's row count (Meng, "Scalable simple
    random sampling and stratified sampling", 2013). The probability that too few pass is below 1e-30.
    """
    stratum_counts = scratch.keep(
        df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    )
    # Generate random values directly after the scan, where a retried task sees the same rows in the same order.
    scored_df = join_lookup(
        df.withColumn("draw", rand(seed)), stratum_counts, strata, null_safe=True
    )
    candidates = scored_df.filter(col("draw") * col("stratum_rows") < 2 * size + 200)
    row_number = F.row_number().over(Window.partitionBy(*strata).orderBy("draw"))
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") <= size)
        .drop("draw", "place")
    )
