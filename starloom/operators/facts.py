"""Build facts from staged rows, and denormalise facts back into wide rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from starloom.operators.dimensions import extract_members
from starloom.operators.joins import all_not_null
from starloom.operators.lookups import HotKeys, plan_join_order, join_lookup
from starloom.schemas import MEASURE_COLUMNS, Dimension, Star, StarFrames
from starloom.storage import ScratchSpace


def hot_natural_keys(staged_df: DataFrame, dimensions: Iterable[Dimension]) -> HotKeys:
    return HotKeys(staged_df, *(dimension.match_on for dimension in dimensions))


def hot_foreign_keys(star: StarFrames) -> HotKeys:
    return HotKeys(star.facts, *([key] for key in star.members))


def resolve_surrogate_keys(
    staged_df: DataFrame, star: Star, members: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace the natural keys of staged rows with surrogate keys, producing one fact per combination of matches.

    Nulls never match, so rows with a null in a natural key are dropped. Fan-out joins run last and
    each join drops its join keys, which keeps the shuffles small.
    """
    df = staged_df.filter(all_not_null(star.match_columns)).select(
        *star.match_columns, *MEASURE_COLUMNS
    )
    hot_keys = hot_natural_keys(df, star.dimensions)
    for dimension in sorted(star.dimensions, key=lambda dimension: dimension.fans_out):
        lookup_df = members[dimension.key].select(dimension.key, *dimension.match_on)
        df = join_lookup(df, lookup_df, dimension.match_on, hot=hot_keys).drop(
            *dimension.match_on
        )
    return df


def with_weight(
    staged_df: DataFrame, dimensions: Iterable[Dimension], scratch: ScratchSpace
) -> DataFrame:
    """Add each staged row's ``weight``, the number of facts that joining it to these dimensions would produce.

    Every row matches the member derived from it, so only natural keys shared by several members
    are looked up. The weight of a row with a null natural key is meaningless.
    """
    fan_out_dims = [dimension for dimension in dimensions if dimension.fans_out]
    shared_keys = scratch.keep_all(
        extract_members(staged_df, dim)
        .groupBy(*dim.match_on)
        .count()
        .filter("count > 1")
        for dim in fan_out_dims
    )
    df = staged_df.withColumn("weight", lit(1))
    hot_keys = hot_natural_keys(staged_df, fan_out_dims)
    for dimension, key_counts in zip(fan_out_dims, shared_keys):
        df = join_lookup(df, key_counts, dimension.match_on, "left", hot=hot_keys)
        df = df.withColumn("weight", col("weight") * coalesce("count", lit(1))).drop(
            "count"
        )
    return df


def join_dimensions(
    star: StarFrames, how: str = "inner", selective: Collection[str] = ()
) -> DataFrame:
    """Join the facts to their dimensions, placing the dimension attributes before the measures.

    An inner join drops facts with no matching member. ``selective`` lists the keys of filtered dimensions.
    """
    df, hot_keys = star.facts, hot_foreign_keys(star)
    for key, members in plan_join_order(star.members, selective):
        df = join_lookup(df, members, [key], how, hot=hot_keys)
    id_columns = [
        column for column in star.facts.columns if column not in MEASURE_COLUMNS
    ]
    attributes = [
        column
        for key, members in star.members.items()
        for column in members.columns
        if column != key
    ]
    measures = [column for column in star.facts.columns if column in MEASURE_COLUMNS]
    return df.select(*id_columns, *attributes, *measures)
