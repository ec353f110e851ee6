"""Sketch-based approximate aggregates with bounded error, using one scan and a bounded-size shuffle.

Each task builds its own sketches. They are merged in two stages, first within each salt bucket and then
across buckets, so no single task has to merge a sketch from every upstream task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.operators.joins import with_empty_groups

NUM_SALT_BUCKETS = 256
# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# This size keeps the normalised rank error within 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
# Spark's limit on the number of counters in a frequent-items sketch.
MAX_COUNTERS = 1_000_000


def estimate_distinct_counts(
    rows: DataFrame, group_by: str, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each named set of columns, per value of ``group_by`` and ``overall``.

    Columns: ``name``, ``overall``, the ``group_by`` column, the exact ``row_count`` and the ``estimate``.
    """
    hashes = rows.select(
        group_by,
        *(_fingerprint(columns).alias(name) for name, columns in column_sets.items()),
    )
    sketches = (
        hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name) for name in column_sets
    )
    partial_sketches = hashes.groupBy(group_by, _salt_bucket()).agg(
        count("*").alias("row_count"), *sketches
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in column_sets
    )
    return (
        with_empty_groups(partial_sketches, "row_count")
        .rollup(group_by)
        .agg(
            (grouping_id() == 1).alias("overall"),
            F.sum("row_count").alias("row_count"),
            *estimates,
        )
        .filter("overall OR row_count > 0")
        .unpivot(["overall", group_by, "row_count"], None, "name", "estimate")
        .select("name", "overall", group_by, "row_count", "estimate")
    )


def estimate_quantiles(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the approximate ``quantile`` and exact ``value_count`` for each ``column_name`` and ``percent``."""
    sketch_size = lit(QUANTILE_SKETCH_SIZE)
    partial_sketches = rows.groupBy(_salt_bucket()).agg(
        *(count(column).alias(f"{column}_count") for column in columns),
        *(
            kll_sketch_agg_double(col(column).cast("double"), sketch_size).alias(column)
            for column in columns
        ),
    )
    merged_sketches = [
        struct(
            lit(column).alias("column_name"),
            zeroifnull(F.sum(f"{column}_count")).alias("value_count"),
            call_function("kll_merge_agg_double", col(column), sketch_size).alias(
                "sketch"
            ),
        )
        for column in columns
    ]
    has_values = col("value_count") > 0
    values = [
        when(has_values, kll_sketch_get_quantile_double("sketch", lit(p / 100)))
        for p in percents
    ]
    return (
        partial_sketches.select(inline(array(*merged_sketches)))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percents)), array(*values))).alias(
                "percent", "quantile"
            ),
        )
        .select("column_name", "percent", "value_count", "quantile")
    )


def common_values(
    rows: DataFrame, columns: Sequence[str], min_share: float, max_error: float = 0.001
) -> DataFrame:
    """Find the non-null values in each column whose estimated share of rows is at least ``min_share``.

    Returns ``column_name``, ``value``, ``estimate`` and ``share``. Each share is accurate to within ``max_error``.
    """
    num_counters = min(math.ceil(2 / max_error), MAX_COUNTERS)

    def call_top_k(step: str, column: Column) -> Column:
        return call_function(f"approx_top_k_{step}", column, lit(num_counters))

    sketches = (
        call_top_k("accumulate", col(column)).alias(column) for column in columns
    )
    counts = call_top_k("estimate", call_top_k("combine", col("sketch")))
    return (
        rows.groupBy(_salt_bucket())
        .agg(count("*").alias("row_count"), *sketches)
        .unpivot("row_count", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("row_count").alias("row_count"), counts.alias("counts"))
        .select("row_count", "column_name", inline("counts").alias("value", "estimate"))
        .filter(isnotnull("value") & (col("estimate") >= col("row_count") * min_share))
        .selectExpr("column_name", "value", "estimate", "estimate / row_count AS share")
    )


def _salt_bucket() -> Column:
    return pmod(spark_partition_id(), lit(NUM_SALT_BUCKETS)).alias("lane")


def _fingerprint(columns: Sequence[str]) -> Column:
    """Hash a combination of values. ``xxhash64`` skips nulls, so each column's null flag is hashed as well."""
    return xxhash64(*columns, *map(isnull, columns))
