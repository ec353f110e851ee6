"""Incremental, reversible line deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased, stored as a 128-bit
hash. A key of at least ``min_length`` characters that occurs in two or more documents is a duplicate: it
is kept in the document with the smallest id (its owner) and removed from all others.

A ``LineIndex`` tracks the exact document references and reference count of each key. Sharded cuckoo
filters of the duplicate keys prefilter these tables, so only probable duplicates are looked up. A key
is inserted into its filter when its count reaches two, and deleted when the count drops below two.
Texts are never stored or modified, so deleting a document restores its lines to the remaining documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from starloom.llm.arrays import as_bytes
from starloom.llm.cuckoo import CuckooFilter
from starloom.llm.texts import nest_input_row, row_key, text_blocks
from starloom.operators.joins import constant_rows
from starloom.operators.lookups import HotKeys, join_lookup
from starloom.storage import ScratchSpace

KEY_COLUMNS = ["key_high", "key_low"]
_TABLES = ("references", "counts", "filters")
_SETTINGS = ("min_length", "keys_per_shard", "shards", "keys")
_FILTERS_SCHEMA = "shard long, cuckoo binary"


def dedup_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Index the documents and remove duplicate lines. See ``LineIndex.dedup`` for details."""
    index = LineIndex.empty(docs.sparkSession, min_length)
    with index.scratch:
        lines = index.keyed_lines(docs)
        return index.insert_lines(lines).dedup(docs, lines)


@dataclass(frozen=True)
class LineIndex:
    """An index snapshot. An update stores only its delta and returns a new snapshot; the old one stays valid.

    ``references`` maps each key to every ``doc_id`` containing it, ``counts`` has each key's document
    count (``holders``) and ``owner``, and ``filters`` has one ``cuckoo`` filter per ``shard``.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    scratch: ScratchSpace
    min_length: int
    keys_per_shard: int
    shards: int = 1
    keys: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, min_length: int = 10, keys_per_shard: int = 1 << 17
    ) -> LineIndex:
        def create_empty_df(*columns: str) -> DataFrame:
            return (
                spark.range(1)
                .selectExpr(*(f"id AS {column}" for column in columns))
                .limit(0)
            )

        filters = create_empty_df("shard").withColumn(
            "cuckoo", lit(None).cast("binary")
        )
        tables = (
            create_empty_df(*KEY_COLUMNS, "doc_id"),
            create_empty_df(*KEY_COLUMNS, "holders", "owner"),
            filters,
        )
        return cls(*tables, ScratchSpace(spark), min_length, keys_per_shard)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES),
            ScratchSpace(spark),
            **settings,
        )

    def save(self, path: str) -> None:
        """Write this snapshot to a new directory with all deltas merged. Settings go last, as the commit marker."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = (lit(getattr(self, name)).alias(name) for name in _SETTINGS)
        constant_rows(self.counts.sparkSession, *settings).write.parquet(
            f"{path}/settings"
        )

    def keyed_lines(self, docs: DataFrame) -> DataFrame:
        """Return the key, ``doc_id``, ``row_key`` and zero-based ``line_no`` of each line that meets ``min_length``."""
        rows = docs.filter("doc_id IS NOT NULL").select(
            col("doc_id").cast("long"), row_key().alias("row_key"), "text"
        )
        schema = "doc_id long, row_key long, line_no int, key_high long, key_low long"
        min_length = self.min_length
        return self.scratch.keep(
            rows.mapInArrow(lambda batches: _hash_lines(batches, min_length), schema)
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index. Inserts are idempotent; to replace a document's text, delete it first."""
        return self.insert_lines(self.keyed_lines(docs))

    def insert_lines(self, lines: DataFrame) -> LineIndex:
        new_refs = self.scratch.keep(lines.select(*KEY_COLUMNS, "doc_id").distinct())
        prev_counts = self.counts
        if self.keys:
            existing_refs = self.scratch.keep(
                join_lookup(self.references, new_refs, new_refs.columns, "left_semi")
            )
            new_refs = self.scratch.keep(
                join_lookup(new_refs, existing_refs, new_refs.columns, "left_anti")
            )
            prev_counts = join_lookup(
                prev_counts,
                new_refs.select(*KEY_COLUMNS).distinct(),
                KEY_COLUMNS,
                "left_semi",
            )
        changes = (
            new_refs.selectExpr(
                *KEY_COLUMNS, "1L AS holders", "doc_id AS owner", "0L AS before"
            )
            .unionByName(prev_counts.withColumn("before", col("holders")))
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.sum("holders").alias("holders"),
                F.min("owner").alias("owner"),
                F.sum("before").alias("before"),
            )
        )
        return self._changed(self.references.unionByName(new_refs), changes)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``, as if they had never been inserted. Unknown ids are ignored."""
        doc_ids = self.scratch.keep(
            docs.select(
                col("doc_id").cast("long"), lit(True).alias("leaves")
            ).distinct()
        )
        flagged_refs = join_lookup(self.references, doc_ids, ["doc_id"], "left")
        changed_keys = self.scratch.keep(
            flagged_refs.filter("leaves").select(*KEY_COLUMNS).distinct()
        )
        retained_id = when(isnull("leaves"), col("doc_id"))
        changes = (
            join_lookup(
                flagged_refs,
                changed_keys,
                KEY_COLUMNS,
                "left_semi",
                hot=HotKeys(self.references, KEY_COLUMNS),
            )
            .groupBy(*KEY_COLUMNS)
            .agg(
                count(retained_id).alias("holders"),
                F.min(retained_id).alias("owner"),
                count("*").alias("before"),
            )
        )
        return self._changed(
            flagged_refs.filter("leaves IS NULL").select(*KEY_COLUMNS, "doc_id"),
            changes,
        )

    def dedup(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Remove duplicate lines owned by other documents, adding ``n_lines`` (original count) and ``n_dropped``.

        Texts are split on line feeds and never truncated. A null or empty text counts as one empty
        line and is left unchanged, as is a row with a null id. Rows that share an id are treated as
        one document, so they are not deduplicated against each other. Other columns pass through,
        unless their names match the two new ones. Empty input gives an empty result. Pass ``lines``
        to reuse the precomputed ``keyed_lines`` of these documents.
        """
        lines = self.keyed_lines(docs) if lines is None else lines
        cogrouped = self._by_shard(lines.select(*KEY_COLUMNS).distinct()).cogroup(
            self.filters.groupBy("shard")
        )
        candidate_keys = self.scratch.keep(
            cogrouped.applyInArrow(_probe_filter, "key_high long, key_low long")
        )
        duplicate_keys = self.counts.filter("holders > 1").drop("holders")
        owners = self.scratch.keep(
            join_lookup(duplicate_keys, candidate_keys, KEY_COLUMNS, "left_semi")
        )
        duplicate_lines = join_lookup(lines, owners, KEY_COLUMNS).filter(
            "doc_id != owner"
        )
        to_drop = duplicate_lines.groupBy("doc_id", "row_key").agg(
            collect_set("line_no").alias("dropped")
        )
        to_drop = ScratchSpace(docs.sparkSession).keep(to_drop)

        rows = join_lookup(
            nest_input_row(docs, "doc_id", row_key().alias("row_key")),
            to_drop,
            ["doc_id", "row_key"],
            "left",
        )
        retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        deduped_text = array_join(
            transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
        )
        output_columns = {
            "text": when(isnull("dropped"), col("row.text")).otherwise(deduped_text),
            "n_lines": size("lines").cast("long"),
            "n_dropped": zeroifnull(array_size("dropped")).cast("long"),
        }
        rows = rows.withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
        row = col("row")
        for name in output_columns:
            row = row.withField(name, col(name))
        return rows.withColumns(output_columns).select(row.alias("row")).select("row.*")

    def _by_shard(self, df: DataFrame) -> GroupedData:
        return self._with_shard(df).groupBy("shard")

    def _with_shard(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", pmod("key_high", lit(self.shards)))

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Return the snapshot after applying ``changes``: the affected keys with new and old (``before``) counts."""
        changes = self.scratch.keep(changes)
        counts = changes.filter("holders > 0").drop("before")
        if self.keys:
            counts = counts.unionByName(
                join_lookup(self.counts, changes, KEY_COLUMNS, "left_anti")
            )
        num_keys = (
            self.keys
            + changes.selectExpr(
                "count_if(holders > 0) - count_if(before > 0)"
            ).first()[0]
        )
        num_shards = max(
            self.shards, 1 << (num_keys // self.keys_per_shard).bit_length()
        )
        index = replace(
            self, references=references, counts=counts, keys=num_keys, shards=num_shards
        )

        reused = self.filters.limit(0)
        if self.keys and num_shards == self.shards:
            updates = changes.filter("(holders > 1) != (before > 1)").selectExpr(
                *KEY_COLUMNS, "holders > 1 AS enters"
            )
            cogrouped = self._by_shard(updates).cogroup(self.filters.groupBy("shard"))
            reused = self.scratch.keep(
                cogrouped.applyInArrow(_update_filter, _FILTERS_SCHEMA)
            )
        # Rebuild the filters of new or overflowed shards from the exact counts.
        to_rebuild = index._with_shard(counts.filter("holders > 1")).join(
            reused.select("shard"), "shard", "left_anti"
        )
        rebuilt = (
            to_rebuild.select("shard", "key_low")
            .groupBy("shard")
            .applyInArrow(_build_filter, _FILTERS_SCHEMA)
        )
        return replace(index, filters=reused.union(self.scratch.keep(rebuilt)))


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in text_blocks(batch["text"]):
            positions, hashes = [], []
            for row_index, text in enumerate(as_bytes(texts), row_offset):
                for line_no, key in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if (
                        len(key) >= 4 * min_length
                        or len(key.decode(errors="replace")) >= min_length
                    ):
                        positions.append((row_index, line_no))
                        hashes.append(xxhash.xxh3_128_digest(key))
            row_offset += len(texts)
            row_indices, line_nos = np.array(positions, np.int32).reshape(-1, 2).T
            high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
            ids = {
                name: batch[name].take(row_indices) for name in ("doc_id", "row_key")
            }
            yield pa.record_batch(
                {**ids, "line_no": line_nos, "key_high": high, "key_low": low}
            )


def _filter_row(shard: pa.ChunkedArray, cuckoo: CuckooFilter) -> pa.Table:
    return pa.table({"shard": shard[:1], "cuckoo": [cuckoo.to_bytes()]})


def _build_filter(keys: pa.Table) -> pa.Table:
    return _filter_row(keys["shard"], CuckooFilter.of(keys["key_low"].to_numpy()))


def _update_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Return a shard's updated filter, or an empty table if the shard has no filter or the filter overflows."""
    if not len(stored):
        return stored
    cuckoo = CuckooFilter(stored["cuckoo"][0].as_py())
    keys = changes["key_low"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    cuckoo.delete(keys[~is_insert])
    return (
        _filter_row(stored["shard"], cuckoo)
        if cuckoo.insert(keys[is_insert])
        else stored[:0]
    )


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored):
        return keys.select(KEY_COLUMNS)[:0]
    return keys.select(KEY_COLUMNS).filter(
        CuckooFilter(stored["cuckoo"][0].as_py()).contains(keys["key_low"].to_numpy())
    )
