"""Skew-aware joins of a large table to a smaller one, where a single key may hold a third of the rows.

The join strategy depends on the size of the smaller side relative to ``spark.sql.autoBroadcastJoinThreshold``:

- If it fits within the threshold, Spark uses a broadcast join, and hot keys do not matter.
- If its size per shuffle partition fits, a shuffle hash join builds its hash table from the smaller side.
- Otherwise a sort-merge join is used, which can spill to disk.

Adaptive query execution (AQE) splits large shuffle partitions, but it measures compressed bytes, and a million
copies of one row compress to almost nothing. Hot keys are therefore also detected with a sketch and salted.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from starloom.operators.estimates import common_values
from starloom.operators.joins import join_null_safe
from starloom.session import get_shuffle_partitions

# A key is hot if it would fill this fraction of an average partition. It is salted into buckets of at most that size.
HOT_KEY_FILL_RATIO = 0.5


class HotKeys:
    """Hot values for several join keys of one table, detected lazily in a single pass.

    In a chain of joins, build this from the base table so that detection does not execute any joins.
    """

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self._rows = df
        self._names = {tuple(on): f"key_{index}" for index, on in enumerate(keys)}

    def salts(self, on: Sequence[str]) -> Column:
        """Return the number of salt buckets for each value of the join key, which is 1 unless the value is hot."""
        tiers = self._tiers[self._names[tuple(on)]]
        cases = (
            when(expr(f"{self._hash(on)} IN ({', '.join(hashes)})"), count)
            for count, hashes in tiers.items()
        )
        return coalesce(*cases, lit(1))

    def _hash(self, on: Sequence[str]) -> str:
        # Equal keys produce the same hash only if they have the same type on both sides.
        dtypes = dict(self._rows.dtypes)
        return f"xxhash64({', '.join(f'try_cast({column} AS {dtypes[column]})' for column in on)})"

    @cached_property
    def _tiers(self) -> dict[str, dict[int, list[str]]]:
        """Hashes of each join key's hot values, grouped by salt count. There are at most two per shuffle partition."""
        min_share = HOT_KEY_FILL_RATIO / get_shuffle_partitions(self._rows.sparkSession)
        hashes = self._rows.selectExpr(
            *(f"{self._hash(on)} AS {name}" for on, name in self._names.items())
        )
        tiers = {name: defaultdict(list) for name in hashes.columns}
        for hot_key in common_values(
            hashes, hashes.columns, min_share, max_error=min_share / 4
        ).collect():
            num_salts = 2 << int(math.log2(hot_key.share / min_share))
            tiers[hot_key.column_name][num_salts].append(f"{hot_key.value}L")
        return tiers


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to ``lookup_df``, a stored table that may be filtered or aggregated."""

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, keys, how)
            if null_safe
            else left.join(right, keys, how)
        )

    spark = df.sparkSession
    size = _estimate_size_bytes(lookup_df)
    threshold = _get_broadcast_threshold(spark)
    if size <= max(threshold, 0):
        return join(df, lookup_df, list(on))

    num_salts = (hot or HotKeys(df, on)).salts(on)
    # Salt by partition id, not a random number, so a retried task sends each row to the same shuffle partition.
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if size <= threshold * get_shuffle_partitions(spark):
        replicated_df = replicated_df.hint("shuffle_hash")
    return join(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")


def plan_join_order(
    lookups: Mapping[str, DataFrame], selective: Collection[str] = ()
) -> list[tuple[str, DataFrame]]:
    """Choose the join order for lookups that add columns.

    The ``selective`` lookups come first, starting with those that can be broadcast, so that fewer rows reach later
    joins. Within each group the largest come first, so that any shuffles happen while the rows are still narrow.
    """

    def get_priority(item: tuple[str, DataFrame]) -> tuple[bool, bool, int]:
        name, lookup_df = item
        size = _estimate_size_bytes(lookup_df)
        return (
            name in selective
            and size <= _get_broadcast_threshold(lookup_df.sparkSession),
            name in selective,
            size,
        )

    return sorted(lookups.items(), key=get_priority, reverse=True)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins, as shown by ``explain("cost")``. Reads no data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
