"""Split the cleaned export into person, region and population DataFrames, and build a star schema from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starloom.functions.numbers import nan_as_null
from starloom.functions.regions import region_code
from starloom.functions.text import join_matching_names, tidied
from starloom.operators.constraints import column_rules, verify_keys
from starloom.operators.facts import join_dimensions
from starloom.operators.keys import add_line_index, number_rows
from starloom.plans import ingest
from starloom.schemas import (
    CLEAN_LINES,
    CLEAN_STATS,
    DIM_PERSON,
    DIM_POPULATION,
    DIM_REGION,
    REGION_DIMENSIONS,
    REGION_FACT,
    StarFrames,
    Table,
)
from starloom.session import run_concurrently
from starloom.sources.indexed_csv import read_indexed_csv, write_indexed_csv
from starloom.sources.inputs import read_table
from starloom.sources.warehouse import Load, Warehouse
from starloom.storage import ScratchSpace, compact_partitions

REGION_EXPORT = "region_csv"
REGION_EXPORT_SCHEMA = (
    "row_index bigint, region int, urbanization_rate double, gdp_per_capita double"
)
REGION_STAR_QUARANTINE = "region_star_set_aside"


def write_region_export(load: Load, records_df: DataFrame) -> str:
    """Write the region columns of the records as indexed CSV, and return the output directory.

    The index is zero-based and continues across all files in order. The output path is fixed, and
    publishing the load completely overwrites any previous export.
    """
    regions_df = _encode_region(
        records_df.select("file_id", "line_no", *DIM_REGION.value_columns)
    )
    indexed_df = add_line_index(regions_df, "row_index", load.scratch)
    return load.replace_export(REGION_EXPORT, partial(write_indexed_csv, indexed_df))


def export_from_files(
    path: str, warehouse: Warehouse, *, skip_rejected: bool = False
) -> str:
    """Export the region columns of CSV files on disk. An invalid file fails the export unless ``skip_rejected``."""
    with warehouse.load() as load:
        records_df = ingest.extract_export_records(
            load, ingest.ingest_lines(load, path)
        )
        rejected_df = load.table(ingest.EXPORT_FILES).filter("fault IS NOT NULL")
        ingest.report_rejections(load, rejected_df, fail=not skip_rejected)
        return write_region_export(load, records_df)


def load_region_star(df: DataFrame, warehouse: Warehouse) -> StarFrames:
    """Load each valid row as one member in each of the three dimensions, plus one fact that references them.

    Rows that violate a not-null or length constraint are quarantined in ``region_star_set_aside`` with
    their violations. All four tables use the same row number as their surrogate key, so no join is needed.
    """
    # Skip the region constraints: it is stored as a code, which is never null.
    rules = {}
    for table in REGION_DIMENSIONS:
        rules |= column_rules(
            table.name,
            (field for field in table.value_fields if field.name != "region"),
        )
    checked_df = df.withColumn("broken_rules", join_matching_names(rules))
    columns = [column for table in REGION_DIMENSIONS for column in table.value_columns]
    valid_df = _encode_region(checked_df.filter("broken_rules = ''").select(*columns))
    with warehouse.load() as load:
        numbered_df = number_rows(valid_df, REGION_FACT.key, load.scratch)
        keyed_df = numbered_df.withColumns(
            {table.key: col(REGION_FACT.key) for table in REGION_DIMENSIONS}
        )
        _, facts_df, *dim_dfs = run_concurrently(
            load.spark,
            partial(
                load.replace,
                REGION_STAR_QUARANTINE,
                compact_partitions(checked_df.filter("broken_rules <> ''")),
            ),
            *(
                partial(load.replace, table, keyed_df)
                for table in (REGION_FACT, *REGION_DIMENSIONS)
            ),
        )
        star = StarFrames(
            facts_df,
            {table.key: dim_df for table, dim_df in zip(REGION_DIMENSIONS, dim_dfs)},
        )
        verify_keys(star)
    return star


def region_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the region code, urbanization and GDP from the cleaned files as indexed CSV, and read it back."""
    with Warehouse(spark, target).load() as load:
        path = write_region_export(
            load,
            ingest.extract_export_records(
                load, read_table(spark, data_dir, CLEAN_LINES)
            ),
        )
    return read_indexed_csv(spark, path, REGION_EXPORT_SCHEMA)


def region_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the region star schema from the cleaned table, and return its facts joined to the three dimensions."""
    return join_dimensions(
        load_region_star(
            read_table(spark, data_dir, CLEAN_STATS), Warehouse(spark, target)
        )
    )


def person_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select access to care and education, with a row index in file order."""
    return _build_indexed_frame(read_table(spark, data_dir, CLEAN_STATS), DIM_PERSON)


def region_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the region code, urbanization and GDP, with a row index in file order."""
    return _build_indexed_frame(
        _encode_region(read_table(spark, data_dir, CLEAN_STATS)), DIM_REGION
    )


def population_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select healthcare expenditure, survival rate, cases and deaths, with a row index in file order."""
    return _build_indexed_frame(
        read_table(spark, data_dir, CLEAN_STATS), DIM_POPULATION
    )


def region_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw region value's row count and its code before and after trimming and case normalization."""
    counts_df = (
        read_table(spark, data_dir, CLEAN_STATS)
        .groupBy("region")
        .agg(count("*").alias("row_count"))
    )
    return counts_df.withColumns(
        {
            "region_code": region_code("region"),
            "tidied_code": region_code(tidied("region")),
        }
    )


def _encode_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", region_code("region"))


def _build_indexed_frame(df: DataFrame, table: Table) -> DataFrame:
    double_columns = {
        field.name: nan_as_null(field.name)
        for field in table.value_fields
        if field.type == "double"
    }
    sorted_df = (
        df.orderBy("line_no").select(*table.value_columns).withColumns(double_columns)
    )
    return number_rows(
        sorted_df, "row_index", ScratchSpace(df.sparkSession), first_id=0
    )
