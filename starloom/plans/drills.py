"""Recovery drills that verify, on real data and storage, that failed, interrupted or repeated loads are safe.

Each drill runs in a new warehouse under the shared directory, never in a live one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from starloom.operators.constraints import ConstraintViolation
from starloom.operators.joins import constant_rows, union_all
from starloom.plans import exports
from starloom.plans.maintenance import append_year
from starloom.plans.star import load_star, table_label, get_or_bootstrap_warehouse
from starloom.schemas import CLEAN_STATS, STAR_V1, STAR_V2, Table
from starloom.sources.inputs import read_staged, read_table
from starloom.sources.warehouse import Warehouse
from starloom.storage import FileSystem, ScratchSpace

log = logging.getLogger(__name__)


def failed_load_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to overwrite the stored star schema twice, counting the rows visible to readers after each attempt.

    The first attempt loads all staged rows and fails if any has a null country. The second filters
    those rows out.
    """
    warehouse = get_or_bootstrap_warehouse(spark, data_dir, None)
    staged_df = read_staged(spark, data_dir)
    counts = []
    for attempt, df in enumerate(
        [staged_df, staged_df.filter("country_name IS NOT NULL")], start=1
    ):
        try:
            load_star(warehouse, df, STAR_V2)
            committed = True
        except ConstraintViolation as violation:
            log.warning("Attempt %d was not published: %s", attempt, violation)
            committed = False
        snapshot = warehouse.snapshot()
        counts += [
            snapshot.table(table.name).select(
                lit(attempt).alias("attempt"),
                table_label(table),
                lit(committed).alias("committed"),
                count("*").alias("visible_rows"),
            )
            for table in STAR_V2.tables
        ]
    return union_all(counts)


def restart_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the dimension and fact writes, rerun it, and return id statistics for each table."""
    warehouse = Warehouse(spark)
    staged_df = read_staged(spark, data_dir)
    load_star(warehouse, staged_df, STAR_V1, stop_before_facts=True)
    load_star(warehouse, staged_df, STAR_V1)
    snapshot = warehouse.snapshot()
    return union_all(
        snapshot.table(table.name).select(
            table_label(table),
            count("*").alias("row_count"),
            count_distinct(table.key).alias("distinct_ids"),
            zeroifnull(F.max(table.key)).alias("max_id"),
        )
        for table in STAR_V1.tables
    )


def repeated_year_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the same year to the stored star schema twice, and return fact totals showing the append is idempotent."""
    target = Warehouse(spark).root
    append_year(spark, data_dir, target)
    return append_year(spark, data_dir, target)


def reclaim_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored star schema after an interrupted load, then reclaim unused storage and drop the warehouse.

    Returns each table's visible and on-disk row counts, after reclaiming and again after dropping.
    """
    warehouse = get_or_bootstrap_warehouse(spark, data_dir, None)
    staged_df = read_staged(spark, data_dir)
    load_star(warehouse, staged_df, STAR_V1, stop_before_facts=True)
    load_star(warehouse, staged_df, STAR_V1)
    fs = FileSystem(spark, warehouse.root)
    scratch = ScratchSpace(spark)

    def count_rows(stage: str, table: Table) -> DataFrame:
        snapshot = warehouse.snapshot()
        pattern = f"{warehouse.root}/{table.name}/load=*"
        count_dfs = [
            constant_rows(
                spark, lit(0).alias("visible_rows"), lit(0).alias("rows_on_disk")
            )
        ]
        if table.name in snapshot:
            count_dfs.append(snapshot.table(table.name).selectExpr("1 AS visible_rows"))
        if fs.files(pattern):
            on_disk_df = spark.read.schema(table.ddl).parquet(
                pattern, recursiveFileLookup=True
            )
            count_dfs.append(on_disk_df.selectExpr("1 AS rows_on_disk"))
        totals = (F.sum(column).alias(column) for column in count_dfs[0].columns)
        return union_all(count_dfs).select(
            lit(stage).alias("stage"), table_label(table), *totals
        )

    stage_counts = []
    for stage, cleanup in (("cleaned", warehouse.reclaim), ("dropped", warehouse.drop)):
        cleanup()
        stage_counts.append(
            scratch.keep(
                union_all(count_rows(stage, table) for table in STAR_V1.tables)
            )
        )
    return union_all(stage_counts)


def repeated_export_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned table, then the cleaned files, to the same path, and count the CSV rows after each run."""
    warehouse = Warehouse(spark)
    scratch = ScratchSpace(spark)
    path = f"{warehouse.root}/{exports.REGION_EXPORT}"

    def summarize_export(run: int) -> DataFrame:
        df = spark.read.csv(
            path, exports.REGION_EXPORT_SCHEMA, header=True, recursiveFileLookup=True
        )
        index_bounds = F.min("row_index").alias("first_index"), F.max(
            "row_index"
        ).alias("last_index")
        aggregates = count("*").alias("row_count"), *index_bounds
        return scratch.keep(
            df.groupBy(lit(run).alias("run"), "region").agg(*aggregates)
        )

    with warehouse.load() as load:
        exports.write_region_export(
            load, read_table(spark, data_dir, CLEAN_STATS).withColumn("file_id", lit(1))
        )
    first_run_df = summarize_export(1)
    exports.region_export(spark, data_dir, warehouse.root)
    return first_run_df.union(summarize_export(2))
