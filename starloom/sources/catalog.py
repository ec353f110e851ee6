"""Expose a published warehouse to SQL as temporary views or as a database in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from starloom.operators.joins import union_all
from starloom.schemas import Field, Table
from starloom.session import run_concurrently
from starloom.sources.warehouse import NULL_PARTITION, Snapshot, Warehouse
from starloom.storage import FileSystem


def create_views(snapshot: Snapshot) -> None:
    """Register each table as a temporary view with the same name."""
    for name in snapshot.table_names:
        snapshot.table(name).createOrReplaceTempView(name)


def register_database(warehouse: Warehouse, database: str) -> None:
    """Register the published tables in the catalog with their declared types and compute optimiser statistics.

    The tables are external, so re-registering them after a later load does not modify any files.
    Entries for tables no longer in the warehouse are dropped. Catalog updates are not atomic
    across tables; use a ``Snapshot`` for a consistent read of a single load.
    """
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name")
    spark = warehouse.spark
    snapshot = warehouse.compact()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(f'{warehouse.root}/_catalog')}"
    )
    entries = [
        entry for entry in spark.catalog.listTables(database) if not entry.isTemporary
    ]
    owned_tables = {
        entry.name
        for entry in entries
        if entry.tableType == "EXTERNAL"
        and entry.description == _ownership_comment(snapshot)
    }
    if conflicts := [
        entry.name
        for entry in entries
        if entry.name in snapshot and entry.name not in owned_tables
    ]:
        raise ValueError(
            f"{database} has tables named {', '.join(conflicts)} that do not belong to this warehouse"
        )
    for name in owned_tables:
        spark.sql(f"DROP TABLE {database}.{name}")
    run_concurrently(
        spark,
        *(
            partial(_register_table, snapshot, database, name)
            for name in snapshot.table_names
        ),
    )


def describe_database(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Return each table's row count from the catalog statistics."""
    return union_all(
        spark.sql(f"DESCRIBE EXTENDED {database}.{name}")
        .filter("col_name = 'Statistics'")
        .select(
            lit(name).alias("table_name"),
            regexp_extract("data_type", r"(\d+) rows", 1)
            .cast("bigint")
            .alias("row_count"),
        )
        for name in table_names
    )


def _register_table(snapshot: Snapshot, database: str, name: str) -> None:
    spark = snapshot.spark
    table = snapshot.declaration(name)
    folders = snapshot.folders(name)
    if folders and not table.partition_by:
        location = snapshot.path(name, folders[0])
    else:
        location = f"{snapshot.root}/_catalog/{name}"
        FileSystem(spark, location).create_folder(location)
    spark.sql(
        f"""
        CREATE TABLE {database}.{name} ({", ".join(map(_column_definition, table.fields))}) USING parquet
        {f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""}
        COMMENT {_quote_literal(_ownership_comment(snapshot))} LOCATION {_quote_literal(location)}"""
    )
    if folders and table.partition_by:
        partition_specs = " ".join(
            f"PARTITION ({folder.partition('/')[2].replace(NULL_PARTITION, 'NULL')})"
            f" LOCATION {_quote_literal(snapshot.path(name, folder))}"
            for folder in folders
        )
        spark.sql(f"ALTER TABLE {database}.{name} ADD {partition_specs}")
    spark.sql(
        f"ANALYZE TABLE {database}.{name} COMPUTE STATISTICS FOR COLUMNS {', '.join(_scalar_columns(table))}"
    )


def _column_definition(field: Field) -> str:
    not_null = " NOT NULL" if field.required else ""
    default = "" if field.default is None else f" DEFAULT {field.default}"
    return f"{field.name} {field.type}{not_null}{default}"


def _scalar_columns(table: Table) -> list[str]:
    """Return the columns that support Spark statistics, excluding arrays, maps and structs."""
    return [field.name for field in table.fields if "<" not in field.type]


def _ownership_comment(snapshot: Snapshot) -> str:
    """Return the table comment that marks a catalog entry as owned by this warehouse."""
    return f"Published from {snapshot.root}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
