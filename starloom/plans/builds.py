"""End-to-end pipeline from source CSV files to a published star schema and its marts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.summaries import Mart
from starloom.plans import ingest
from starloom.plans.integrity import write_statistics
from starloom.plans.marts import (
    MARTS_V1,
    MARTS_V2,
    MORTALITY_ANALYSIS,
    MORTALITY_ROLLUP,
    write_marts,
)
from starloom.plans.star import write_star
from starloom.schemas import IMPORT_LINES, STAR_V1, STAR_V2, Star
from starloom.session import run_concurrently
from starloom.sources.inputs import to_staging_schema, read_table
from starloom.sources.warehouse import Load, Snapshot, Warehouse


@dataclass(frozen=True)
class BuildConfig:
    """Warehouse build configuration. ``verdict`` names the file validation column that marks a file as accepted."""

    star: Star
    marts: tuple[Mart, ...]
    verdict: str
    with_statistics: bool = False


VERSION_1 = BuildConfig(STAR_V1, MARTS_V1, "accepted_v1")
VERSION_2 = BuildConfig(STAR_V2, MARTS_V2, "accepted_v2", with_statistics=True)


def write_warehouse(load: Load, records_df: DataFrame, config: BuildConfig) -> None:
    """Stage the typed records, then write the star schema and its marts. Staging data is removed when the load ends."""
    staged_df = load.scratch.keep(
        to_staging_schema(records_df).drop("file_id", "line_no")
    )
    star = write_star(load, staged_df, config.star)
    steps = [partial(write_marts, load, star, config.marts)]
    if config.with_statistics:
        steps.append(partial(write_statistics, load))
    run_concurrently(load.spark, *steps)


def build_from_lines(
    lines_df: DataFrame, warehouse: Warehouse, config: BuildConfig
) -> Snapshot:
    """Overwrite the warehouse with a star schema and its marts, built from raw flat-file lines.

    Rejected files are recorded in the ``rejected_files`` table. The first failure aborts the
    build and leaves the warehouse unchanged.
    """
    with warehouse.load(rebuild=True) as load:
        write_warehouse(
            load,
            ingest.extract_accepted_records(load, lines_df, config.verdict),
            config,
        )
    return load


def build_from_files(
    path: str,
    warehouse: Warehouse,
    config: BuildConfig,
    *,
    skip_rejected: bool = False,
    realign: bool = False,
) -> Snapshot:
    """Rebuild the warehouse from CSV files on disk. A rejected file fails the build unless ``skip_rejected`` is set.

    Columns are read by position. With ``realign``, a file whose header has the expected names in a
    different order is read by name instead.
    """
    with warehouse.load(rebuild=True) as load:
        lines_df = ingest.ingest_lines(load, path)
        if realign:
            lines_df = ingest.realign_files(load, lines_df)
        records_df = ingest.extract_accepted_records(load, lines_df, config.verdict)
        ingest.report_rejections(
            load, load.table(ingest.REJECTED_FILES), fail=not skip_rejected
        )
        write_warehouse(load, records_df, config)
    return load


def build_v1(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the version 1 warehouse with its four marts from the flat files, and return the mortality mart."""
    snapshot = build_from_lines(
        read_table(spark, data_dir, IMPORT_LINES), Warehouse(spark, target), VERSION_1
    )
    return snapshot.table(MORTALITY_ROLLUP.name)


def build_v2(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the version 2 warehouse with its three marts and statistics, and return the mortality mart."""
    snapshot = build_from_lines(
        read_table(spark, data_dir, IMPORT_LINES), Warehouse(spark, target), VERSION_2
    )
    return snapshot.table(MORTALITY_ANALYSIS.name)
