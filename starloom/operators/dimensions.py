"""Extract dimension members from staged rows, and sort, deduplicate and version them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct

from starloom.operators.joins import join_null_safe
from starloom.schemas import Dimension, Table


def extract_members(staged_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct combinations of the dimension's attributes, treating null as a value.

    A dimension with ``one_per_match`` keeps the smallest combination for each natural key, nulls
    first, so the result does not depend on row order or partitioning. Spark applies that limit in
    each task before the shuffle, so a key with many combinations does not cause skew.
    """
    combinations = staged_df.select(*dimension.attributes).distinct()
    if not dimension.one_per_match:
        return combinations
    row_number = F.row_number().over(
        Window.partitionBy(*dimension.match_on).orderBy(*dimension.attributes)
    )
    return (
        combinations.withColumn("place", row_number).filter("place = 1").drop("place")
    )


def sort_members(members: DataFrame, table: Table) -> DataFrame:
    """Sort members by their values, so that the same members get the same ids on every run."""
    return members.orderBy(*table.value_columns)


def find_new_members(df: DataFrame, members: DataFrame, table: Table) -> DataFrame:
    """Return the distinct value combinations in ``df`` that are not in ``members``, using null-safe equality."""
    return df.select(*table.value_columns).subtract(
        members.select(*table.value_columns)
    )


def get_min_member_ids(
    members: DataFrame, key: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the smallest member id for each combination of the ``group_by`` columns."""
    return members.groupBy(*group_by).agg(F.min(key).alias(key))


def retired_members(
    members: DataFrame, survivors: DataFrame, table: Table
) -> DataFrame:
    """Map the id of each duplicate member to the ``surviving_id`` of its match in ``survivors``."""
    joined_df = join_null_safe(
        members,
        survivors.withColumnRenamed(table.key, "surviving_id"),
        table.value_columns,
    )
    return joined_df.filter(col(table.key) != col("surviving_id")).select(
        table.key, "surviving_id"
    )


def build_scd2_history(
    daily_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from one row per ``key`` and ``day``, starting a version when attributes change.

    Adds ``version``, ``valid_from`` and an exclusive ``valid_to``, which is null for the current
    version. Each window partition holds one row per day, regardless of how many reports a key has.
    """
    window = Window.partitionBy(key).orderBy("day")
    snapshot = struct(*attributes)
    changes = daily_df.withColumn(
        "same", snapshot.eqNullSafe(lag(snapshot).over(window))
    ).filter("NOT same")
    return changes.select(
        key,
        F.row_number().over(window).alias("version"),
        *attributes,
        col("day").alias("valid_from"),
        lead("day").over(window).alias("valid_to"),
    )
