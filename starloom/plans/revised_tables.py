"""Merge-on-read tables for the revision feed, whose write cost scales with batch size rather than table size.

Each batch's upserts and tombstones are appended to ``<name>_changes``. On read, the latest change per
key overrides ``<name>_base``. Changes are compacted into the base table only when they reach a fixed
fraction of its size, which bounds the amortized write amplification to a few rows per change.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from starloom.operators.joins import union_all
from starloom.operators.lookups import join_lookup
from starloom.operators.revisions import ORDER_COLUMNS, latest, recency_key
from starloom.schemas import Table, fields_of
from starloom.sources.warehouse import Load, Snapshot

# Compact changes into the base table when they reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.25
# Below that threshold, compact the per-batch change folders into one when there are this many.
MAX_CHANGE_FOLDERS = 64


class ChangeSet(NamedTuple):
    """The result of a batch: changed ``ids``, new active versions, superseded versions, and newly seen ids."""

    ids: DataFrame
    added: DataFrame
    removed: DataFrame
    first_revised: DataFrame


class UpsertTable:
    """Stores the latest version of each report. Withdrawals remain as tombstones so older revisions can't undo them."""

    def __init__(self, name: str, columns: Sequence[str]):
        self.name, self.columns = name, tuple(columns)
        self.feed_columns = ("fact_id", *ORDER_COLUMNS, "withdrawn", *columns)
        self.base = Table(f"{name}_base", fields_of(*self.feed_columns))
        self.changes = Table(f"{name}_changes", self.base.fields)

    def ensure(self, load: Load, seed_df: DataFrame | None = None) -> None:
        """Create the tables if they do not exist. Any revision supersedes all ``seed_df`` rows with the same id."""
        if seed_df is not None:
            seed_df = seed_df.withColumns(
                {**dict.fromkeys(ORDER_COLUMNS, lit(None)), "withdrawn": lit(False)}
            )
        load.ensure(self.base, seed_df)
        load.ensure(self.changes)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current reports, excluding withdrawn ones."""
        merged = self._overridden(
            snapshot.table(self.base.name), snapshot.table(self.changes.name)
        )
        return merged.filter("NOT withdrawn").drop("withdrawn")

    def apply(self, load: Load, revisions: DataFrame) -> ChangeSet | None:
        """Upsert and delete reports. Returns None if the batch contains no newer revisions."""
        base = load.table(self.base.name)
        changes = load.table(self.changes.name)
        batch = load.scratch.keep(latest(revisions, ["fact_id"], self.feed_columns[1:]))
        # Find the existing versions in one scan, skipping files whose ids are all outside the batch's range.
        in_range = col("fact_id").between(
            *batch.agg(F.min("fact_id"), F.max("fact_id")).first()
        )
        batch_ids = batch.select("fact_id")
        matched_dfs = (
            join_lookup(df.filter(in_range), batch_ids, ["fact_id"], "left_semi")
            for df in (base, changes)
        )
        existing = self._overridden(*load.scratch.keep_all(matched_dfs))
        max_recency = existing.groupBy("fact_id").agg(
            F.max(recency_key()).alias("known")
        )
        updates = batch.join(max_recency, "fact_id", "left").filter(
            isnull("known") | (col("known") < recency_key())
        )
        updates = load.append(self.changes, updates)
        if updates.isEmpty():
            return None
        self._compact_if_due(load)
        changed_ids = updates.select("fact_id")
        superseded = join_lookup(existing, changed_ids, ["fact_id"], "left_semi")
        new_ids = batch_ids.join(max_recency, "fact_id", "left_anti")
        return ChangeSet(
            changed_ids,
            updates.filter("NOT withdrawn"),
            superseded.filter("NOT withdrawn"),
            new_ids,
        )

    def _overridden(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = join_lookup(
            base, changes.select("fact_id"), ["fact_id"], "left_anti"
        )
        return union_all(
            [unchanged, latest(changes, ["fact_id"], self.feed_columns[1:])]
        )

    def _compact_if_due(self, load: Load) -> None:
        base = load.table(self.base.name)
        changes = load.table(self.changes.name)
        if changes.count() >= COMPACTION_THRESHOLD * base.count():
            load.replace(self.base, self._overridden(base, changes))
            load.truncate(self.changes)
        elif len(load.folders(self.changes.name)) >= MAX_CHANGE_FOLDERS:
            load.replace(
                self.changes, latest(changes, ["fact_id"], self.feed_columns[1:])
            )
