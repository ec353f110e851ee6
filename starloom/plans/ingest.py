"""Ingest and validate delivered CSV files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.joins import union_all
from starloom.operators.lookups import join_lookup
from starloom.schemas import (
    CLEAN_LINES,
    FLAT_COLUMNS,
    IMPORT_LINES,
    QUARANTINE,
    STAGING,
)
from starloom.session import run_concurrently
from starloom.sources import flat_csv, named_csv
from starloom.sources.csv_lines import read_csv_lines
from starloom.sources.inputs import read_table
from starloom.sources.warehouse import Load, Warehouse
from starloom.storage import compact_partitions

log = logging.getLogger(__name__)

DELIVERED_FILES = "delivered_files"
REJECTED_FILES = "rejected_files"
REALIGNED_FILES = "realigned_files"
EXPORT_FILES = "export_files"


class RejectedFiles(Exception):
    """Raised when a delivery contains rejected files and skipping them is not enabled."""


def ingest_lines(load: Load, path: str) -> DataFrame:
    """Read the lines of CSV files on disk, recording each file's ``path`` and ``status`` in ``delivered_files``."""
    delivery = read_csv_lines(load.spark, path, load.scratch)
    load.replace(DELIVERED_FILES, delivery.files)
    return delivery.lines


def realign_files(load: Load, lines_df: DataFrame) -> DataFrame:
    """Return flat-file lines with columns in the expected order, recording the changed files in ``realigned_files``."""
    return flat_csv.realign_columns(
        lines_df, load.replace(REALIGNED_FILES, flat_csv.detect_column_orders(lines_df))
    )


def report_rejections(load: Load, rejected_df: DataFrame, *, fail: bool) -> None:
    """Report the count of any rejected files and details of the first. Raise if ``fail``, otherwise log a warning."""
    count = rejected_df.count()
    if count:
        first_rejected = (
            load.table(DELIVERED_FILES)
            .join(rejected_df, "file_id")
            .orderBy("file_id")
            .first()
        )
        message = f"{count} rejected file(s), the first being {first_rejected.asDict()}"
        if fail:
            raise RejectedFiles(message)
        log.warning("Going on without %s", message)


def extract_accepted_records(
    load: Load, lines_df: DataFrame, accepted_column: str = "accepted_v1"
) -> DataFrame:
    """Return typed records from flat files passing ``accepted_column``, recording other files in ``rejected_files``."""
    rejected_df = load.replace(
        REJECTED_FILES,
        flat_csv.validate_flat_files(lines_df).filter(f"NOT {accepted_column}"),
    )
    return flat_csv.parse_valid_records(
        join_lookup(lines_df, rejected_df, ["file_id"], "left_anti")
    )


def extract_export_records(load: Load, lines_df: DataFrame) -> DataFrame:
    """Return records from the valid export files, recording each rejected file's ``fault`` in ``export_files``."""
    return named_csv.read_records(
        lines_df, load.replace(EXPORT_FILES, named_csv.describe_files(lines_df))
    )


def load_strictly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the flat files by column position into the typed staging table, accepting or rejecting each file in full."""
    with Warehouse(spark, target).load() as load:
        return load.replace(
            STAGING,
            extract_accepted_records(load, read_table(spark, data_dir, IMPORT_LINES)),
        )


def load_realigned(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the flat files strictly, after realigning any whose header lists the 25 columns in a different order."""
    with Warehouse(spark, target).load() as load:
        lines_df = realign_files(load, read_table(spark, data_dir, IMPORT_LINES))
        return load.replace(STAGING, extract_accepted_records(load, lines_df))


def load_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage valid records and quarantine the rest, so that one invalid line does not reject an entire file.

    Returns every record with its ``status`` and either its parsed values or its ``raw_line``.
    """
    valid_df, invalid_df = flat_csv.split_records(
        read_table(spark, data_dir, IMPORT_LINES)
    )
    with Warehouse(spark, target).load() as load:
        loaded_df, quarantined_df = run_concurrently(
            spark,
            partial(load.replace, STAGING, valid_df),
            partial(load.replace, QUARANTINE, compact_partitions(invalid_df)),
        )
    loaded_df = loaded_df.select(
        "file_id", "line_no", lit("loaded").alias("status"), *FLAT_COLUMNS
    )
    return union_all(
        [loaded_df, quarantined_df.withColumn("status", lit("quarantined"))]
    )


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which load versions would accept each flat file, along with its first invalid line."""
    return flat_csv.validate_flat_files(read_table(spark, data_dir, IMPORT_LINES))


def field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the flat files that violates its declared type, length or precision."""
    return flat_csv.find_field_errors(read_table(spark, data_dir, IMPORT_LINES))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers that differ from the 25-column schema, where a positional load would misalign values."""
    return flat_csv.detect_header_drift(read_table(spark, data_dir, IMPORT_LINES))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flat files, whose records a load would double-count."""
    return flat_csv.find_duplicate_files(read_table(spark, data_dir, IMPORT_LINES))


def read_by_name(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read the nine required columns of the cleaned export by header name, regardless of each file's column order."""
    with Warehouse(spark, target).load() as load:
        return extract_export_records(load, read_table(spark, data_dir, CLEAN_LINES))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each valid export file from all of its values."""
    lines_df = read_table(spark, data_dir, CLEAN_LINES)
    return named_csv.infer_types(lines_df, named_csv.describe_files(lines_df))
