"""Load staged rows into the dimension and fact tables of a star schema."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.constraints import (
    raise_on_violation,
    verify_keys,
    verify_not_null,
)
from starloom.operators.dimensions import sort_members, extract_members
from starloom.operators.facts import resolve_surrogate_keys, join_dimensions
from starloom.operators.joins import all_not_null
from starloom.schemas import FACT, STAR_V1, STAR_V2, Dimension, Star, StarFrames
from starloom.session import run_concurrently
from starloom.sources.catalog import describe_database, register_database
from starloom.sources.inputs import read_staged, read_stored_star
from starloom.sources.warehouse import Load, Snapshot, Warehouse
from starloom.storage import compact_partitions


def write_dimension(
    load: Load, staged: DataFrame, dimension: Dimension, *, set_aside: bool = False
) -> DataFrame:
    """Write the dimension's members with surrogate keys 1..N, ordered by attribute values.

    A staged row with a null in a NOT NULL column fails the load. With ``set_aside``, such rows
    are quarantined in the table ``<dimension>_set_aside`` instead.
    """
    table = dimension.table

    def write_members(df: DataFrame) -> DataFrame:
        return load.replace(table, sort_members(extract_members(df, dimension), table))

    required_columns = [field.name for field in table.required_fields]
    if not (set_aside and required_columns):
        return write_members(staged)
    members, _ = run_concurrently(
        load.spark,
        partial(write_members, staged.filter(all_not_null(required_columns))),
        partial(
            load.replace,
            f"{table.name}_set_aside",
            compact_partitions(staged.filter(~all_not_null(required_columns))),
        ),
    )
    return members


def write_dimensions(
    load: Load, staged: DataFrame, star: Star, *, set_aside: bool = False
) -> dict[str, DataFrame]:
    """Write all dimensions concurrently. Each write reads only the staged columns it needs."""
    if not set_aside:
        for dimension in star.dimensions:
            verify_not_null(staged, dimension.table)
    writes = (
        partial(write_dimension, load, staged, dimension, set_aside=set_aside)
        for dimension in star.dimensions
    )
    return dict(zip(star.keys, run_concurrently(load.spark, *writes)))


def write_star(
    load: Load, staged: DataFrame, star: Star, *, set_aside: bool = False
) -> StarFrames:
    """Write the dimensions, then the facts, and verify all keys."""
    members = write_dimensions(load, staged, star, set_aside=set_aside)
    star_frames = StarFrames(
        load.replace(star.fact, resolve_surrogate_keys(staged, star, members)), members
    )
    verify_keys(star_frames)
    return star_frames


def load_star(
    warehouse: Warehouse,
    staged: DataFrame,
    star: Star,
    *,
    set_aside: bool = False,
    stop_before_facts: bool = False,
) -> Snapshot:
    """Atomically replace the warehouse contents with a new star schema and return the tables written.

    The staged rows are read in place, so the load leaves no staging table or cache behind.
    ``stop_before_facts`` simulates a crash by leaving the dimensions written but unpublished.
    """
    load = warehouse.load(rebuild=True)
    if stop_before_facts:
        write_dimensions(load, staged, star, set_aside=set_aside)
        load.abandon()
        return load
    with load:
        write_star(load, staged, star, set_aside=set_aside)
    return load


def bootstrap_star(warehouse: Warehouse, stored_star: StarFrames) -> None:
    """Initialise a warehouse that has no facts yet with an exact copy of a stored star schema.

    An existing dimension is kept, provided it maps every stored surrogate key to the same natural key.
    """
    with warehouse.load() as load:
        for dimension in (
            dimension
            for dimension in STAR_V1.dimensions
            if dimension.table.name in load
        ):
            key_columns, name = [
                dimension.key,
                *dimension.match_on,
            ], dimension.table.name
            missing_members = (
                stored_star.members[dimension.key]
                .select(key_columns)
                .subtract(load.table(name).select(key_columns))
            )
            raise_on_violation(
                {
                    f"{name} lacks members of the star to be adopted": missing_members.count()
                }
            )
        table_frames = zip(
            STAR_V1.tables,
            [*(stored_star.members[key] for key in STAR_V1.keys), stored_star.facts],
        )
        run_concurrently(
            load.spark, *(partial(load.ensure, table, df) for table, df in table_frames)
        )


def get_or_bootstrap_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    """Return the warehouse at ``target``, bootstrapping it from ``data_dir`` if it has no fact table."""
    warehouse = Warehouse(spark, target)
    if FACT.name not in warehouse.snapshot():
        bootstrap_star(warehouse, read_stored_star(spark, data_dir))
    return warehouse


def table_label(table: Table) -> Column:
    """Return the literal ``table_name`` column that identifies a star schema table in reports."""
    return lit("fact" if table.name == FACT.name else table.name).alias("table_name")


def load_star_v1(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the version 1 star schema from the staged table and return the denormalised facts."""
    snapshot = load_star(
        Warehouse(spark, target), read_staged(spark, data_dir), STAR_V1
    )
    return join_dimensions(snapshot.star(STAR_V1))


def load_star_v2(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the version 2 star schema, quarantining rows without a country, and return the denormalised facts."""
    snapshot = load_star(
        Warehouse(spark, target), read_staged(spark, data_dir), STAR_V2, set_aside=True
    )
    return join_dimensions(snapshot.star(STAR_V2))


def load_into_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the version 2 star schema, register and analyse it in the Spark catalog, and return its row counts."""
    warehouse = Warehouse(spark, target)
    database = database or f"starloom_{uuid.uuid4().hex}"
    load_star(warehouse, read_staged(spark, data_dir), STAR_V2, set_aside=True)
    register_database(warehouse, database)
    return describe_database(spark, database, [table.name for table in STAR_V2.tables])


def country_descriptions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the version 1 country dimension: the distinct combinations of country name and attributes."""
    return _publish_dimension(spark, data_dir, target, STAR_V1.dimension("country_id"))


def countries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the version 2 country dimension: one member per name, keeping the row whose attributes sort first."""
    return _publish_dimension(spark, data_dir, target, STAR_V2.dimension("country_id"))


def demographics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the demographic dimension: the distinct pairs of median age and education level."""
    return _publish_dimension(spark, data_dir, target, STAR_V1.dimension("demo_id"))


def health_factors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the risk-factor dimension: the distinct combinations of the six rates."""
    return _publish_dimension(spark, data_dir, target, STAR_V1.dimension("factor_id"))


def healthcare(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the healthcare dimension: the distinct combinations of spending, screening and access."""
    return _publish_dimension(
        spark, data_dir, target, STAR_V1.dimension("healthcare_id")
    )


def _publish_dimension(
    spark: SparkSession, data_dir: str, target: str | None, dimension: Dimension
) -> DataFrame:
    """Rebuild one dimension with new surrogate keys. Fails if any fact references its current keys."""
    with Warehouse(spark, target).load() as load:
        if FACT.name in load:
            reference_count = (
                load.table(FACT.name).filter(all_not_null([dimension.key])).count()
            )
            raise_on_violation(
                {f"{dimension.table.name} is in use by facts": reference_count}
            )
        return write_dimension(
            load, read_staged(spark, data_dir), dimension, set_aside=True
        )
