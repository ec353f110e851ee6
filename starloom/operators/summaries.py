"""Data marts: rollups, cubes and grouping sets, computed from additive partial aggregates.

Spark replicates every input row once per grouping set, 16 times for a four-column cube. To limit
this, facts are pre-aggregated into *sums*: one row per group at the finest grain, with its number of
``facts`` and, for each quantity, a ``<quantity>_sum`` and a non-null ``<quantity>_count``. Only those
rows are replicated. Unlike means, sums can also be weighted, added and subtracted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, lit, try_divide, when

from starloom.functions.bands import grouping_column, source_column
from starloom.functions.numbers import rounded_ratio
from starloom.operators.dimensions import extract_members
from starloom.operators.facts import hot_foreign_keys, with_weight
from starloom.operators.joins import all_not_null, with_empty_groups
from starloom.operators.lookups import plan_join_order, join_lookup
from starloom.schemas import COLUMN_TYPES, Star, StarFrames
from starloom.storage import ScratchSpace

Grouping = tuple[str, ...]

# Maps each quantity that marts aggregate to its source column in the fact table.
QUANTITIES = {
    "cases": "breast_cancer_cases",
    "deaths": "breast_cancer_deaths",
    "women": "women_population",
    "incidence": "cases_per_100k",
    "mortality": "mortality_rate",
    "survival": "survival_rate",
}

# Decimals are widened before summing. This is the widest type whose sum (up to 1e16) Spark still
# stores in a 64-bit long.
_SUMMAND_TYPE = "decimal(8,2)"


@dataclass(frozen=True)
class Measure:
    """A mart output column, computed from the sums of ``quantity``, or from ``facts`` if ``quantity`` is None."""

    quantity: str | None
    column: Callable[[], Column]


FACT_COUNT = Measure(None, lambda: col("facts"))


def total(quantity: str, sql_type: str = "bigint") -> Measure:
    return Measure(
        quantity, lambda: when(_count(quantity) > 0, _sum(quantity)).cast(sql_type)
    )


def value_count(quantity: str) -> Measure:
    return Measure(quantity, lambda: _count(quantity))


def mean(quantity: str) -> Measure:
    return Measure(
        quantity, lambda: try_divide(_sum(quantity).cast("double"), _count(quantity))
    )


def rounded_mean(quantity: str) -> Measure:
    """Return a measure for the exact mean, rounded once to the source column's two decimal places."""
    sql_type = COLUMN_TYPES[QUANTITIES[quantity]]
    return Measure(
        quantity, lambda: rounded_ratio(_sum(quantity), _count(quantity), sql_type)
    )


def rollup(*columns: str) -> tuple[Grouping, ...]:
    return tuple(columns[:length] for length in range(len(columns), -1, -1))


def cube_groupings(*columns: str) -> tuple[Grouping, ...]:
    return tuple(
        chain.from_iterable(
            combinations(columns, length) for length in range(len(columns), -1, -1)
        )
    )


@dataclass(frozen=True)
class Mart:
    """A summary table definition. Grouping columns, which may be bands, are ordered by first appearance.

    A column outside a row's grouping set is null, just like a null in the data. ``with_level`` adds a
    ``level`` bitmask to distinguish them: one bit is set per ungrouped column, with the last column
    as the least significant bit.
    """

    name: str
    groupings: tuple[Grouping, ...]
    measures: Mapping[str, Measure]
    with_level: bool = False

    @property
    def grain(self) -> Grouping:
        return _deduplicate(chain.from_iterable(self.groupings))

    @property
    def quantities(self) -> tuple[str, ...]:
        return _deduplicate(
            measure.quantity for measure in self.measures.values() if measure.quantity
        )

    def level(self, *grouping: str) -> int:
        """Return the ``level`` (grouping ID) of the rows grouped by exactly these columns."""
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(self.grain))
            if column not in grouping
        )


def common_grain(marts: Iterable[Mart]) -> Grouping:
    """Return the coarsest grain from which all the marts can be computed."""
    return _deduplicate(column for mart in marts for column in mart.grain)


def common_quantities(marts: Iterable[Mart]) -> tuple[str, ...]:
    return _deduplicate(quantity for mart in marts for quantity in mart.quantities)


def summarise(sums_df: DataFrame, mart: Mart, **required_groups: Sequence) -> DataFrame:
    """Compute a mart from sums at its grain or a finer one.

    Empty groups are omitted, but the grand total always appears, as in standard SQL. If
    ``required_groups`` is given, such as ``year=[2022, 2023]``, those subtotals always appear instead.
    """
    grouped_df = aggregate_grouping_sets(
        with_empty_groups(sums_df, "facts", **required_groups), mart
    )
    return present(
        grouped_df.filter(f"facts > 0 OR level = {mart.level(*required_groups)}"), mart
    )


def aggregate_grouping_sets(sums_df: DataFrame, mart: Mart) -> DataFrame:
    """Aggregate sums over the mart's grouping sets and tag each row with its ``level``."""
    aggregates = (
        F.sum(column).alias(column) for column in _sum_column_names(mart.quantities)
    )
    return sums_df.groupingSets(mart.groupings, *mart.grain).agg(
        grouping_id().cast("int").alias("level"), *aggregates
    )


def present(grouped_df: DataFrame, mart: Mart) -> DataFrame:
    """Project grouped sums to the mart's output columns."""
    level_columns = ["level"] if mart.with_level else []
    return grouped_df.select(
        *level_columns,
        *mart.grain,
        *(measure.column().alias(name) for name, measure in mart.measures.items()),
    )


def aggregate_rows(
    df: DataFrame, grain: Sequence[str], quantities: Iterable[str]
) -> DataFrame:
    """Aggregate to sums at ``grain``, counting each row as one fact and deriving any missing band columns."""
    aggregates = [count("*").alias("facts")]
    for quantity in quantities:
        column = QUANTITIES[quantity]
        summand = (
            col(column).cast(_SUMMAND_TYPE)
            if COLUMN_TYPES[column].startswith("decimal")
            else column
        )
        aggregates += [
            F.sum(summand).alias(f"{quantity}_sum"),
            count(column).alias(f"{quantity}_count"),
        ]
    return df.groupBy(
        *(name if name in df.columns else grouping_column(name) for name in grain)
    ).agg(*aggregates)


def reaggregate_sums(
    sums_df: DataFrame,
    grain: Sequence[str],
    quantities: Iterable[str],
    weight: Column | int = 1,
) -> DataFrame:
    """Re-aggregate sums to a coarser grain, multiplying each row by ``weight``."""
    return sums_df.groupBy(*grain).agg(
        *(
            F.sum(col(name) * weight).alias(name)
            for name in _sum_column_names(quantities)
        )
    )


def aggregate_star(
    star: StarFrames,
    grain: Sequence[str],
    quantities: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to every dimension and aggregate to sums. An inner join drops unmatched facts; a left join keeps them.

    The grain may include ``has_<key>``, which is true for facts that match that dimension. Grouping
    columns are derived before the join, so a band is computed once per member rather than per fact.
    """
    joined_df = star.facts
    hot_keys = hot_foreign_keys(star)
    for key, members_df in plan_join_order(star.members):
        group_columns = [
            grouping_column(name)
            for name in grain
            if source_column(name) in members_df.columns
        ]
        joined_df = join_lookup(
            joined_df,
            members_df.select(key, *group_columns, lit(True).alias(f"has_{key}")),
            [key],
            how,
            hot=hot_keys,
        )
    return aggregate_rows(joined_df, grain, quantities)


def aggregate_by_country(
    star: StarFrames,
    grain: Sequence[str],
    quantities: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Compute sums at a grain of fact and country columns, pre-aggregating by ``country_id`` before the join."""
    countries_df = star.members["country_id"]
    fact_columns = [column for column in grain if column not in countries_df.columns]
    sums_df = aggregate_rows(star.facts, ("country_id", *fact_columns), quantities)
    return reaggregate_sums(
        sums_df.join(countries_df, "country_id", how), grain, quantities
    )


def aggregate_staged(
    staged_df: DataFrame, star: Star, mart: Mart, scratch: ScratchSpace
) -> DataFrame:
    """Compute the same sums as ``aggregate_star`` for a mart directly from staging, without loading the star schema.

    Each staged row is weighted by the number of facts it would produce, which avoids the join fan-out.
    """
    country_dimension = star.dimension("country_id")
    other_dimensions = [
        dimension for dimension in star.dimensions if dimension is not country_dimension
    ]
    non_key_attributes = {
        column
        for dimension in other_dimensions
        for column in dimension.attributes
        if column not in dimension.match_on
    }
    if non_key_attributes & set(map(source_column, mart.grain)):
        raise ValueError(
            f"A fact may differ from its staged row in {sorted(non_key_attributes)}; summarise the loaded star."
        )
    country_columns = [
        column
        for column in mart.grain
        if column in country_dimension.attributes and column != "country_name"
    ]
    non_country_columns = [
        column for column in mart.grain if column not in country_dimension.attributes
    ]

    weighted_df = with_weight(staged_df, other_dimensions, scratch).filter(
        all_not_null(star.match_columns)
    )
    sums_df = aggregate_rows(
        weighted_df, ("country_name", "weight", *non_country_columns), mart.quantities
    )
    member_counts_df = (
        extract_members(staged_df, country_dimension)
        .groupBy("country_name", *country_columns)
        .count()
    )
    return reaggregate_sums(
        sums_df.join(member_counts_df, "country_name"),
        mart.grain,
        mart.quantities,
        col("weight") * col("count"),
    )


def _sum(quantity: str) -> Column:
    return col(f"{quantity}_sum")


def _count(quantity: str) -> Column:
    return col(f"{quantity}_count")


def _sum_column_names(quantities: Iterable[str]) -> list[str]:
    return [
        "facts",
        *(
            f"{quantity}_{suffix}"
            for quantity in quantities
            for suffix in ("sum", "count")
        ),
    ]


def _deduplicate(names: Iterable[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(names))
