"""Join and union helpers. For joins of a large table with hot keys, see ``lookups``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated join input so that skewed partitions on the other side can be split.

    Adaptive query execution (AQE) splits them only when the join itself shuffles both sides.
    """
    return aggregated_df.hint("rebalance")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality on the ``on`` columns, keeping the left side's join keys."""
    aliases = {column: f"_right_{column}" for column in on}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """True where none of ``columns`` is null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(spark: SparkSession, *columns: Column) -> DataFrame:
    """Return one row of constants or, if a column is a generator expression, the rows it yields."""
    return spark.range(1, numPartitions=1).select(*columns)


def with_empty_groups(counts_df: DataFrame, count: str, **keys: Sequence) -> DataFrame:
    """Add a row with a ``count`` of 0 for each combination of ``keys``, or a single row if no keys are given.

    A later aggregation then reports those groups even if they have no data. In particular a rollup
    gets its grand total, which Spark, unlike standard SQL, omits for empty input.
    """
    zero_rows = constant_rows(counts_df.sparkSession, lit(0).alias(count))
    for name, values in keys.items():
        zero_rows = zero_rows.withColumn(name, explode(lit(list(values))))
    return union_all([counts_df, zero_rows])
