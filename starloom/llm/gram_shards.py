"""Corpus bit counts, sharded across a number of hash tables that scales with the corpus size.

An n-gram is assigned to a shard by the hash of its last three context bytes. All its long contexts end in
these bytes, so one shard can both count and predict it. N-grams are pre-aggregated before the shuffle, so
a passage repeated across many texts is sent to its shards only once per block of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    compress_columns,
    mix64,
    sum_by_key,
    decompress_columns,
)
from starloom.llm.bit_mixer import (
    BOUNDARY,
    CONTEXT_BYTES,
    LONG_ORDERS,
    SHORT_ORDERS,
    Predictors,
    extract_ngrams,
    last_bytes,
)
from starloom.llm.count_tables import collect_count_table
from starloom.llm.texts import blocks_of_task

PAIR_BATCH_SIZE = 1 << 20


def normalise_text(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def extract_text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-grams of all texts and each text's start offset."""
    padded_texts = [
        BOUNDARY * CONTEXT_BYTES + normalise_text(text) + BOUNDARY
        for text in as_bytes(texts)
    ]
    offsets = lengths_to_offsets([len(text) - CONTEXT_BYTES for text in padded_texts])
    ngrams = np.empty(offsets[-1], np.uint64)
    for text, start, stop in zip(padded_texts, offsets, offsets[1:]):
        ngrams[start:stop] = extract_ngrams(text)
    return ngrams, offsets


def assign_shards(ngrams: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(last_bytes(ngrams >> 8, min(LONG_ORDERS))) % shards).astype(
        np.min_scalar_type(shards)
    )


def partition_by_shard(
    ngrams: np.ndarray, values: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Return one row per non-empty ``shard``, with its compressed (n-gram, value) ``pairs``."""
    shard_ids = assign_shards(ngrams, shards)
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids)
    partitions = (
        indices for indices in np.split(order, np.cumsum(sizes)) if len(indices)
    )
    pairs = [
        compress_columns(ngrams[indices], values[indices].astype(np.uint64))
        for indices in partitions
    ]
    return pa.record_batch(
        {
            "shard": np.flatnonzero(sizes).astype(np.int32),
            "pairs": pa.array(pairs, pa.binary()),
        }
    )


def pairs_of(value: pa.Scalar) -> np.ndarray:
    return decompress_columns(value.as_py(), np.uint64, 2)


def added(*pairs: np.ndarray) -> np.ndarray:
    """Merge arrays of (key, value) pairs into one array sorted by key, summing the values of each key."""
    return np.stack(sum_by_key(*np.hstack([np.zeros((2, 0), np.uint64), *pairs])))


def batch_pairs[T](
    labelled_pairs: Iterable[tuple[T, np.ndarray]],
) -> Iterator[list[tuple[T, np.ndarray]]]:
    """Buffer labelled arrays until they reach ``PAIR_BATCH_SIZE`` pairs, so equal n-grams are processed together."""
    batch, size = [], 0
    for label, pairs in labelled_pairs:
        batch.append((label, pairs))
        if (size := size + pairs.shape[1]) >= PAIR_BATCH_SIZE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def count_shards(
    texts: DataFrame, shards: int, table_bits: int, common_grams: int
) -> DataFrame:
    """Count the n-grams in the ``text`` column and return one row per ``shard``.

    Each row has the compressed long-context ``counts``, the shard's quota of the most ``common`` n-grams,
    the suffix counts used by the short contexts (``endings``), and the counts of all its n-grams (``tally``).
    """
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_ngrams, shards=shards), "shard int, pairs binary"
    )
    count_partition = partial(
        _count_shard, table_bits=table_bits, common=common_grams // shards
    )
    schema = "shard long, counts binary, common binary, endings binary, tally binary"
    return partial_counts.repartitionById(shards, "shard").mapInArrow(
        count_partition, schema
    )


def build_short_predictors(tables: DataFrame, table_bits: int) -> Predictors:
    """Build the short-context predictors. Short contexts are few at any corpus size, so all shards share them."""

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch], counts: np.ndarray
    ) -> None:
        for batch in batches:
            for suffix_counts in batch["endings"]:
                Predictors(SHORT_ORDERS, counts).add(*pairs_of(suffix_counts))

    return Predictors(
        SHORT_ORDERS,
        collect_count_table(
            tables.select("endings"), accumulate_counts, 2 << table_bits
        ),
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for texts in blocks_of_task(batches):
        ngrams, _ = extract_text_ngrams(texts)
        ngrams.sort()
        run_ends = np.flatnonzero(np.append(ngrams[1:] != ngrams[:-1], True))
        ngrams = ngrams[run_ends]
        yield partition_by_shard(ngrams, np.diff(run_ends, prepend=-1), shards)


def _count_shard(
    batches: Iterable[pa.RecordBatch], table_bits: int, common: int
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    predictors = Predictors(LONG_ORDERS, np.zeros(2 << table_bits, np.int64))
    ngram_counts = added()
    for pair_batch in batch_pairs(
        (shard, pairs_of(pairs)) for batch in batches for pairs in batch["pairs"]
    ):
        ngram_counts = added(ngram_counts, *(pairs for _, pairs in pair_batch))
    ngrams, frequencies = ngram_counts
    predictors.add(ngrams, frequencies)
    row = {
        "shard": shard,
        "counts": compress_columns(predictors.counts.astype(np.float32)),
        "common": compress_columns(
            np.sort(ngrams[np.argsort(frequencies)[::-1][:common]])
        ),
        "endings": compress_columns(
            *added(np.stack([last_bytes(ngrams, max(SHORT_ORDERS) + 1), frequencies]))
        ),
        "tally": compress_columns(ngrams, frequencies),
    }
    yield pa.RecordBatch.from_pylist([row])
