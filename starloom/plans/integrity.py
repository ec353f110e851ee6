"""Integrity checks and statistics for the stored star schema, which was written without enforced constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators import constraints
from starloom.operators.joins import union_all
from starloom.operators.statistics import (
    compute_column_statistics,
    estimate_column_statistics,
)
from starloom.plans.star import get_or_bootstrap_warehouse
from starloom.schemas import (
    CLEAN_STATS,
    REGION_DIMENSIONS,
    STAR_V1,
    STAR_V2,
    STORED_COUNTRY,
    STORED_DIMENSIONS,
    STORED_FACTS,
    STORED_NAMES,
    STORED_TABLES,
)
from starloom.sources.inputs import read_stored_star, read_table
from starloom.sources.warehouse import Load, Warehouse

KEY_VIOLATIONS = "offending_keys"
STATISTICS = "table_statistics"


def write_statistics(load: Load, *, exact: bool = False) -> DataFrame:
    """Write the star schema's column statistics to the same warehouse version as the tables they describe."""
    tables = {table.name: load.table(table.name) for table in STAR_V1.tables}
    return load.replace(
        STATISTICS,
        (
            compute_column_statistics(tables)
            if exact
            else estimate_column_statistics(tables)
        ),
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that each stored table's primary key is unique and non-null, and write any violations."""
    tables = {table: read_table(spark, data_dir, table) for table in STORED_TABLES}
    violations_df = Warehouse(spark, target).publish(
        KEY_VIOLATIONS, constraints.offending_keys(tables)
    )
    return constraints.primary_key_report(tables, violations_df)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the stored facts with no matching dimension member. Null keys are not violations."""
    star = read_stored_star(spark, data_dir)
    return union_all(
        constraints.find_orphan_foreign_keys(star, key).select(
            lit(key).alias("key_column"), "*"
        )
        for key in star.members
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that would violate a not-null constraint of the v2 or region star schema."""
    # The region star schema stores region as a code, and even a null region maps to one.
    required_fields_by_table = {
        STORED_COUNTRY: STAR_V2.dimension("country_id").table.required_fields,
        STORED_FACTS: STAR_V2.fact.required_fields,
        CLEAN_STATS: [
            f
            for table in REGION_DIMENSIONS
            for f in table.required_fields
            if f.name != "region"
        ],
    }
    return union_all(
        constraints.not_null_report(
            table.name, read_table(spark, data_dir, table), fields
        )
        for table, fields in required_fields_by_table.items()
    )


def unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored dimension members that no fact references."""
    star = read_stored_star(spark, data_dir)
    return union_all(
        constraints.find_unreferenced_ids(star, key).select(
            lit(table.name).alias("dimension"), "*"
        )
        for key, table in STORED_DIMENSIONS.items()
    )


def table_statistics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute and save exact column statistics for the warehouse's star schema, or for a copy of the stored one.

    The result identifies each table by its name in the input directory.
    """
    with get_or_bootstrap_warehouse(spark, data_dir, target).load() as load:
        return write_statistics(load, exact=True).replace(
            STORED_NAMES, subset="table_name"
        )
