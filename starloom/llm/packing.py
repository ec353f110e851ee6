"""Pack tokenised documents into as few training sequences as possible, splitting only those that cannot fit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starloom.llm.arrays import lengths_to_offsets, concat_ranges
from starloom.llm.bin_packing import assign_bins
from starloom.llm.texts import nest_input_row, text_blocks
from starloom.llm.token_ids import MemoisedTokenizer, read_tokenizer
from starloom.session import get_shuffle_partitions
from starloom.storage import ScratchSpace

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the document), ``length`` and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields just ``end_id``. Each row is a
    separate document, regardless of id. Other columns are ignored, and empty input gives no pieces.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        end_token = np.array([end_id], "<u4")
        for batch in batches:
            tokenizer = tokenizer or MemoisedTokenizer(tokenizer_definition)
            row_offset = 0
            for texts in text_blocks(batch["text"]):
                encoded = tokenizer.encode(texts)
                token_ids = np.concatenate(
                    [part for text_ids in encoded for part in (text_ids, end_token)]
                )
                doc_lengths = np.array([len(text_ids) + 1 for text_ids in encoded])
                yield _build_piece_batch(
                    batch["doc_id"][row_offset : row_offset + len(texts)],
                    doc_lengths,
                    token_ids,
                    capacity,
                )
                row_offset += len(texts)

    rows = docs.select(col("doc_id").cast("long"), "text")
    return rows.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    *,
    shard_size: int = 16_384,
    max_passes: int = 64,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` in that sequence.

    A full-length piece forms its own sequence and is not shuffled. The rest are hash-partitioned into shards
    of about ``shard_size`` rows, so no source or group of duplicates is concentrated in one. Each shard is
    packed by best fit and at most ``max_passes`` swap passes. Sequence ids are not consecutive; they increase
    with the input position of each sequence's first piece. Other columns pass through, but any existing
    ``sequence_id`` or ``offset`` is replaced. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    rows = nest_input_row(
        pieces.drop(*_PLACEMENT_COLUMNS),
        col("length").cast("long"),
        monotonically_increasing_id().alias("place"),
    )
    rows = ScratchSpace(pieces.sparkSession).keep(rows)
    is_short = col("length").between(1, capacity - 1)
    is_full = col("length") == capacity
    n_short, n_full, n_total = rows.agg(
        count_if(is_short), count_if(is_full), count("*")
    ).first()
    if n_short + n_full < n_total:
        raise ValueError(
            f"{n_total - n_short - n_full} pieces have no length from 1 to {capacity}."
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        lengths = shard["length"].to_numpy()
        bins = assign_bins(lengths, capacity, max_passes)
        order = np.argsort(bins, kind="stable")
        bin_starts = np.searchsorted(bins[order], bins[order])
        offsets = lengths_to_offsets(lengths[order])[:-1]
        placements = {
            "sequence_id": shard["place"].take(order[bin_starts]),
            "offset": offsets - offsets[bin_starts],
        }
        return pa.table({"row": shard["row"].take(order), **placements})

    full_pieces = rows.filter(is_full).selectExpr(
        "row", "place AS sequence_id", "0L AS offset"
    )
    n_shards = n_short // shard_size + 1
    sharded = rows.filter(is_short).withColumn(
        "shard", pmod(xxhash64("place"), lit(n_shards)).cast("int")
    )
    # Shards are small but expensive to pack, so they must not be coalesced into a few tasks based on byte size.
    n_partitions = min(n_shards, get_shuffle_partitions(pieces.sparkSession))
    packed = (
        sharded.repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, full_pieces.schema.toNullable())
    )
    return packed.union(full_pieces).select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            expr("pieces.doc_id AS doc_ids"),
            expr("pieces.offset AS offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, doc_lengths: np.ndarray, token_ids: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(
            (lengths_to_offsets(lengths) * token_ids.itemsize).astype(np.int32)
        ),
        pa.py_buffer(token_ids),
    ]
    columns = {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    piece_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), **columns, "ids": piece_ids}
    )
