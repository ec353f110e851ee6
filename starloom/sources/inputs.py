"""Readers for the input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import (
    DEFAULT_YEAR,
    HEALTH_STATS,
    STAT_REVISIONS,
    STORED_DIMENSIONS,
    STORED_FACTS,
    StarFrames,
    Table,
)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed flat table, staged for loading into the star schema."""
    return to_staging_schema(read_table(spark, data_dir, HEALTH_STATS))


def to_staging_schema(flat_df: DataFrame) -> DataFrame:
    """Rename the flat file's columns to match the star schema; only ``country`` differs."""
    return flat_df.withColumnRenamed("country", "country_name")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_default_year(read_table(spark, data_dir, STAT_REVISIONS))


def with_default_year(revisions: DataFrame) -> DataFrame:
    return revisions.fillna({"year": DEFAULT_YEAR})


def read_stored_star(spark: SparkSession, data_dir: str, *keys: str) -> StarFrames:
    """Read the legacy warehouse, which enforced no constraints, with the given dimensions (default: all four)."""
    dimensions = {
        key: read_table(spark, data_dir, STORED_DIMENSIONS[key])
        for key in keys or STORED_DIMENSIONS
    }
    return StarFrames(read_table(spark, data_dir, STORED_FACTS), dimensions)
