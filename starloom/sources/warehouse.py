"""A versioned warehouse of Parquet tables with atomic multi-table commits.

A load writes only new folders, ``<table>/load=<name>``, and then publishes them by creating one
small manifest, ``_manifests/<version>.json``, that lists the folders of every table. Readers use the
latest manifest, so they never see a load that failed, was interrupted or is still running.

A run can delete only what it wrote itself. Data from earlier runs is never overwritten or deleted:
once unreferenced, it is listed for the storage owner to remove.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from copy import deepcopy
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from starloom.operators.constraints import column_rules, raise_on_violation
from starloom.operators.keys import number_for_writing
from starloom.schemas import Field, Star, StarFrames, Table
from starloom.storage import (
    FileSystem,
    ScratchSpace,
    is_unique_name,
    new_shared_folder,
    generate_unique_name,
)

log = logging.getLogger(__name__)

# The value Spark uses in a partition folder's name when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST_GLOB = f"_manifests/{'[0-9]' * 12}.json"
# Exports are staged in this folder, and archived here when a newer version replaces them.
_EXPORT_VERSIONS_DIR = "_exports"
# Marks an export as managed by the warehouse and records the name of its staging folder.
_EXPORT_MARKER_FILE = "_written_as"

# Folders and manifests created by this process's finished loads: the only paths it may reclaim.
_created_by_this_run: set[str] = set()


def _empty_manifest() -> dict:
    return {"tables": {}, "streams": {}}


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:012d}.json"


def _get_latest_version(fs: FileSystem, root: str) -> int:
    latest_manifest = fs.last_file(f"{root}/{_MANIFEST_GLOB}")
    return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0


def _archive_export(fs: FileSystem, root: str, name: str) -> None:
    """Move the named export, if it exists, back to its staging folder."""
    if fs.exists(marker_path := f"{root}/{name}/{_EXPORT_MARKER_FILE}"):
        fs.move(
            f"{root}/{name}",
            f"{root}/{_EXPORT_VERSIONS_DIR}/{fs.read_text(marker_path)}",
        )


class _WriteResult(NamedTuple):
    folder: str
    row_count: int
    last_id: int | None


class Snapshot:
    """A consistent view of all tables at one warehouse version, isolated from later loads."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["tables"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self.manifest["tables"])

    @property
    def streams(self) -> dict[str, dict]:
        """The checkpoint and last committed micro-batch of each stream that writes to these tables."""
        return self.manifest["streams"]

    def declaration(self, name: str) -> Table:
        """Return a table's definition, including its column types and constraints."""
        if name not in self:
            raise LookupError(
                f"No table {name} in version {self.version} of {self.root}"
            )
        entry = self.manifest["tables"][name]
        return Table(
            name,
            tuple(Field(**field) for field in entry["fields"]),
            entry["key"],
            entry["partition_by"],
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the table root. An empty table has none."""
        return self.manifest["tables"][name]["folders"] if name in self else []

    def path(self, name: str, folder: str) -> str:
        return f"{self.root}/{name}/{folder}"

    def table(self, name: str) -> DataFrame:
        return self._read(self.declaration(name), self.folders(name))

    def star(self, star: Star) -> StarFrames:
        dimensions = {
            dimension.key: self.table(dimension.table.name)
            for dimension in star.dimensions
        }
        return StarFrames(self.table(star.fact.name), dimensions)

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
            return self.spark.createDataFrame([], table.ddl).limit(0)
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(
            *(self.path(table.name, folder) for folder in folders)
        ).selectExpr(*table.columns)


class Load(Snapshot):
    """A transaction that builds the next warehouse version and reads its own writes.

    As a context manager, it is published on success and rolled back on error.

    Every write casts the rows to the table's declared types, fills in defaults, assigns sequential IDs
    from ``first_id`` in row order if the key column is missing, and raises ``ConstraintViolation``
    if a not-null or length constraint is violated. It returns the rows just written. Different tables
    may be written from different threads.
    """

    def __init__(self, base: Snapshot, rebuild: bool):
        manifest = _empty_manifest() if rebuild else deepcopy(base.manifest)
        super().__init__(base.spark, base.root, base.version + 1, manifest)
        self.scratch = ScratchSpace(base.spark)
        self._base = base
        self._files = FileSystem(base.spark, base.root)
        self._created: list[str] = []
        self._exports: dict[str, str] = {}

    def __enter__(self) -> Load:
        return self

    def __exit__(self, exc_type: type | None, *_exc_info: object) -> None:
        self.scratch.remove()
        if exc_type:
            self._discard()
        elif self.manifest != self._base.manifest or self._exports:
            self._publish()

    def abandon(self) -> None:
        """End the load as a crash would, leaving its folders on storage unpublished."""
        _created_by_this_run.update(self._created)

    def ensure(self, table: Table, df: DataFrame | None = None) -> DataFrame:
        """Return the table, creating it (empty or from ``df``) if it does not exist."""
        if table.name in self:
            return self.table(table.name)
        return self._declare(table, [], [] if df is None else self._store(table, df))

    def replace(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``. If only a table name is given, the schema is taken from ``df``."""
        table = Table.like(table, df) if isinstance(table, str) else table
        return self._declare(table, [], self._store(table, df))

    def append(self, table: Table, df: DataFrame, first_id: int = 1) -> DataFrame:
        """Append ``df`` to the table. An empty DataFrame leaves the table unchanged."""
        return self._declare(
            table, self.folders(table.name), self._store(table, df, first_id)
        )

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table."""
        self._declare(table, [], [])

    def replace_partition(
        self, table: Table, value: int, df: DataFrame, first_id: int = 1
    ) -> DataFrame:
        """Overwrite one partition with ``df``, which omits the partition column. Other partitions are not rewritten."""
        folders = self._store(
            table.altering(table.partition_by, default=value), df, first_id
        )
        return self._declare(table, self._other_partitions(table, [value]), folders)

    def replace_partitions(
        self, table: Table, values: Iterable[int | None], df: DataFrame
    ) -> DataFrame:
        """Overwrite only the given partitions with ``df``, which includes the partition column."""
        return self._declare(
            table, self._other_partitions(table, values), self._store(table, df)
        )

    def replace_export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a new staging folder, which replaces ``<root>/<name>`` when the load is published.

        Returns the final path. Raises ``FileExistsError`` if that path exists and is not an export.
        """
        path = f"{self.root}/{name}"
        if self._files.exists(path) and not self._files.exists(
            f"{path}/{_EXPORT_MARKER_FILE}"
        ):
            raise FileExistsError(f"{path} is not an export of this warehouse")
        folder = self._exports[name] = self._new_folder(_EXPORT_VERSIONS_DIR)
        write_fn(self.path(_EXPORT_VERSIONS_DIR, folder))
        self._files.create_text(
            f"{self.path(_EXPORT_VERSIONS_DIR, folder)}/{_EXPORT_MARKER_FILE}", folder
        )
        return path

    def _other_partitions(
        self, table: Table, values: Iterable[int | None]
    ) -> list[str]:
        suffixes = tuple(
            f"/{table.partition_by}={NULL_PARTITION if value is None else value}"
            for value in values
        )
        return [
            folder
            for folder in self.folders(table.name)
            if not folder.endswith(suffixes)
        ]

    def _store(self, table: Table, df: DataFrame, first_id: int = 1) -> list[str]:
        """Write ``df`` and return its data folders: one per partition, or none if it is empty."""
        needs_ids = table.key is not None and table.key not in df.columns
        result = (
            self._write_numbered(table, df, first_id)
            if needs_ids
            else self._write(table, df)
        )
        log.info("Wrote %d rows to %s", result.row_count, table.name)
        path = self.path(table.name, result.folder)
        if not result.row_count:
            self._files.remove_own(path)
            return []
        if table.partition_by:
            return [
                f"{result.folder}/{name}"
                for name in self._files.subfolders(path, f"{table.partition_by}=")
            ]
        return [result.folder]

    def _write_numbered(
        self, table: Table, df: DataFrame, first_id: int
    ) -> _WriteResult:
        """Write ``df`` once, with its final sequential IDs, and check that they have no gaps."""
        result = self._write(
            table.altering(table.key, required=True),
            number_for_writing(df, table.key, first_id),
        )
        if result.row_count:
            raise_on_violation(
                {
                    f"{table.name}.{table.key} has gaps": result.last_id
                    - first_id
                    + 1
                    - result.row_count
                }
            )
        return result

    def _write(self, table: Table, df: DataFrame) -> _WriteResult:
        """Write ``df`` to a new folder, counting rows and column constraint violations in the same pass."""
        defaulted = [
            field
            for field in table.fields
            if field.default is not None and field.name not in df.columns
        ]
        provided = [field for field in table.fields if field not in defaulted]
        rules = column_rules(table.name, provided)
        observation = Observation()
        typed_df = df.selectExpr(
            *(f"CAST({field.name} AS {field.storage_type})" for field in provided)
        )
        observed_df = typed_df.observe(
            observation,
            count("*").alias("row_count"),
            F.max(table.key or lit(None)).alias("last_id"),
            *(
                count(when(is_violated, True)).alias(rule)
                for rule, is_violated in rules.items()
            ),
        )
        output_df = observed_df.withColumns(
            {field.name: lit(field.default).cast(field.type) for field in defaulted}
        )
        folder = self._new_folder(table.name)
        output_df.write.parquet(
            self.path(table.name, folder), partitionBy=table.partition_by
        )
        metrics = observation.get
        raise_on_violation({rule: metrics[rule] for rule in rules})
        return _WriteResult(folder, metrics["row_count"], metrics["last_id"])

    def _new_folder(self, name: str) -> str:
        folder = f"load={generate_unique_name()}"
        self._created.append(self.path(name, folder))
        return folder

    def _declare(
        self, table: Table, retained_folders: list[str], new_folders: list[str]
    ) -> DataFrame:
        """Register the table and its folders in the manifest, and return the rows in ``new_folders``."""
        self.manifest["tables"][table.name] = {
            "fields": [asdict(field) for field in table.fields],
            "key": table.key,
            "partition_by": table.partition_by,
            "folders": retained_folders + new_folders,
        }
        return self._read(table, new_folders)

    def _publish(self) -> None:
        manifest_file = _manifest_path(self.root, self.version)
        try:
            if _get_latest_version(self._files, self.root) != self._base.version:
                raise FileExistsError(manifest_file)
            self._files.create_text(manifest_file, json.dumps(self.manifest, indent=1))
        except FileExistsError:
            self._discard()
            raise
        for name, folder in self._exports.items():
            _archive_export(self._files, self.root, name)
            self._files.move(
                self.path(_EXPORT_VERSIONS_DIR, folder), f"{self.root}/{name}"
            )
        _created_by_this_run.update(self._created, [manifest_file])
        log.info("Published version %d of %s", self.version, self.root)

    def _discard(self) -> None:
        for folder in self._created:
            self._files.remove_own(folder)


class Warehouse:
    """A warehouse stored at ``root``, which defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = root or new_shared_folder(spark, "warehouse")
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of a published version, by default the latest."""
        version = (
            _get_latest_version(self._files, self.root) if version is None else version
        )
        if not version:
            return Snapshot(self.spark, self.root, 0, _empty_manifest())
        manifest = json.loads(self._files.read_text(_manifest_path(self.root, version)))
        return Snapshot(self.spark, self.root, version, manifest)

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def load(self, *, rebuild: bool = False) -> Load:
        """Start a load for the next version. With ``rebuild`` it starts empty, dropping all existing tables.

        If another load is published first, this one fails with ``FileExistsError`` and changes nothing.
        """
        return Load(self.snapshot(), rebuild)

    def publish(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite and publish one table, and return the written rows."""
        with self.load() as load:
            return load.replace(table, df)

    def compact(self) -> Snapshot:
        """Compact tables fragmented by appends into one folder per table or partition."""
        with self.load() as load:
            for name in load.table_names:
                partitions = [folder.partition("/")[2] for folder in load.folders(name)]
                if len(set(partitions)) < len(partitions):
                    load.replace(load.declaration(name), load.table(name))
        return self.snapshot()

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders that no retained version references: those of superseded, interrupted and running loads."""
        retained_snapshots = map(self.snapshot, self._versions()[:keep_versions])
        referenced = {
            (name, folder.partition("/")[0])
            for snapshot in retained_snapshots
            for name in snapshot.table_names
            for folder in snapshot.folders(name)
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in self._files.subfolders(self.root)
            for folder in self._files.subfolders(f"{self.root}/{name}", "load=")
            if (name, folder) not in referenced
            and is_unique_name(folder.removeprefix("load="))
        ]

    def reclaim(self, keep_versions: int = 1) -> list[str]:
        """Delete expired manifests and unused folders created by this run, and return those created by other runs.

        The result also includes the folders of in-progress loads, from this run or any other, so
        delete the returned paths only while no load is running.
        """
        if keep_versions < 1:
            raise ValueError("The published version must be kept.")
        expired_manifests = [
            _manifest_path(self.root, version)
            for version in self._versions()[keep_versions:]
        ]
        owned_paths = set(_created_by_this_run)
        skipped_paths = []
        for path in [*expired_manifests, *self.unused_folders(keep_versions)]:
            if path in owned_paths:
                self._files.remove_own(path)
                _created_by_this_run.discard(path)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def drop(self) -> list[str]:
        """Drop all tables and ``reclaim`` their storage. Exports are retained for downstream consumers."""
        with self.load(rebuild=True):
            pass
        return self.reclaim()

    def _versions(self) -> list[int]:
        """List the published versions that are still on storage, newest first."""
        manifest_names = self._files.files(f"{self.root}/{_MANIFEST_GLOB}")
        return sorted(
            (int(name.removesuffix(".json")) for name in manifest_names), reverse=True
        )
