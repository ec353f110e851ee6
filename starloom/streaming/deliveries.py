"""Streaming ingestion of flat-file lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from starloom.operators.joins import union_all
from starloom.schemas import IMPORT_LINES, QUARANTINE, STAGING
from starloom.session import run_concurrently
from starloom.sources import flat_csv
from starloom.sources.warehouse import Load, Warehouse
from starloom.storage import compact_partitions
from starloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream


def ingest_lines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid records to the staging table, quarantine invalid ones, and return totals per file."""

    def prepare(load: Load) -> None:
        load.ensure(STAGING)
        load.ensure(QUARANTINE)

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        valid_df, invalid_df = flat_csv.split_records(batch_df)
        run_concurrently(
            spark,
            partial(load.append, STAGING, valid_df),
            partial(load.append, QUARANTINE, compact_partitions(invalid_df)),
        )

    lines_df = read_stream(spark, data_dir, IMPORT_LINES, pace)
    snapshot = run_stream(
        "ingest_lines", lines_df, Warehouse(spark, target), pace, prepare, apply_batch
    )
    return (
        union_all([snapshot.table(STAGING.name), snapshot.table(QUARANTINE.name)])
        .groupBy("file_id")
        .agg(
            count_if(isnull("raw_line")).alias("loaded"),
            count("raw_line").alias("quarantined"),
            F.sum("breast_cancer_cases").alias("total_cases"),
            F.sum("breast_cancer_deaths").alias("total_deaths"),
        )
    )
