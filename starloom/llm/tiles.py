"""Pairwise comparison within arbitrarily large buckets, using tasks of bounded size.

An oversized bucket is split into blocks, and each pair of blocks forms a tile. Member pairs are generated
inside a task in bounded batches and are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.arrays import lengths_to_offsets, concat_ranges, batch_slices
from starloom.operators.lookups import join_lookup
from starloom.storage import ScratchSpace

PAIR_BATCH_SIZE = 1 << 14

type Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def assign_tiles(
    members: DataFrame,
    weight: Column,
    block_weight: int,
    scratch: ScratchSpace,
    settled: Column | None = None,
) -> DataFrame:
    """Explode each ``node`` into one row per assigned tile, replacing ``bucket`` with ``tile`` and ``side``.

    Each pair of members in a bucket is compared in exactly one tile. Pairs of ``settled`` members can be
    skipped, so the row count grows linearly with bucket size when nearly all members are settled.
    """
    members = members.withColumn("settled", lit(False) if settled is None else settled)
    is_settled = col("settled")

    def n_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / block_weight)

    oversized_buckets = (
        members.groupBy("bucket")
        .agg(
            n_blocks(~is_settled).alias("open"),
            n_blocks(is_settled).alias("closed"),
            F.sum(weight).alias("total"),
        )
        .filter(col("total") > block_weight)
        .drop("total")
    )
    n_open_blocks = greatest("open", lit(1))
    n_closed_blocks = zeroifnull("closed")
    node_hash = xxhash64("node")
    block = when(
        is_settled & (n_closed_blocks > 0),
        n_open_blocks + pmod(node_hash, n_closed_blocks),
    )
    n_partner_blocks = when(is_settled, n_open_blocks).otherwise(
        n_open_blocks + n_closed_blocks
    )
    tile = struct(
        "bucket",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )
    return (
        join_lookup(members, scratch.keep(oversized_buckets), ["bucket"], "left")
        .withColumn("block", block.otherwise(pmod(node_hash, n_open_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(
            {"tile": tile, "side": signum(col("block") - col("partner")).cast("byte")}
        )
        .drop("bucket", "settled", "open", "closed", "block", "partner")
    )


def group_by_tile(dealt: DataFrame) -> DataFrame:
    """Collect the ``members`` of each ``tile`` into one row, dropping tiles with fewer than two."""
    member = struct(*(column for column in dealt.columns if column != "tile"))
    tiles = (
        dealt.repartition("tile")
        .groupBy("tile")
        .agg(collect_list(member).alias("members"))
    )
    return tiles.filter("size(members) > 1")


def pairs_in_tiles(tiles: pa.RecordBatch) -> Pairs:
    """Yield the pairs to compare in a batch of grouped tiles, as indices into its flattened members."""
    sizes = tiles["members"].value_lengths().to_numpy()
    sides = tiles["members"].flatten().field("side").to_numpy()
    indices = np.arange(len(sides))
    n_pairs = np.repeat(lengths_to_offsets(sizes)[1:], sizes) - indices - 1
    for batch in batch_slices(n_pairs, PAIR_BATCH_SIZE):
        left = np.repeat(indices[batch], n_pairs[batch])
        right = concat_ranges(indices[batch] + 1, n_pairs[batch])
        should_compare = sides[left] + sides[right] == 0
        yield left[should_compare], right[should_compare]


def shortlist(
    dealt: DataFrame, candidates: Callable[[pa.RecordBatch], Pairs]
) -> DataFrame:
    """Return the ``tile``, ``node`` and ``side`` of members that appear in a pair yielded by ``candidates``."""

    def filter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            members = tiles["members"].flatten()
            is_candidate = np.zeros(len(members), bool)
            for left, right in candidates(tiles):
                is_candidate[left] = is_candidate[right] = True
            tile = tiles["tile"].take(tiles["members"].value_parent_indices())
            columns = {
                "tile": tile,
                "node": members.field("node"),
                "side": members.field("side"),
            }
            yield pa.record_batch(columns).filter(is_candidate)

    return group_by_tile(dealt).mapInArrow(
        filter_members, dealt.select("tile", "node", "side").schema.toNullable()
    )
