"""Distributed aggregation of fixed-size count tables over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from starloom.llm.arrays import compress_columns, decompress_columns

CHUNK_CELLS = 1 << 17
TABLES_PER_MERGE = 1024
_CHUNKS = "start long, cells binary"

type Count = Callable[[Iterable[pa.RecordBatch], np.ndarray], None]


def collect_count_table(df: DataFrame, count_fn: Count, n_cells: int) -> np.ndarray:
    """Collect the output of ``count_chunks`` to the driver as a dense float array."""
    table = np.zeros(n_cells, np.float32)
    for start, chunk in count_chunks(df, count_fn, n_cells).collect():
        table[start : start + CHUNK_CELLS] = decompress_columns(chunk, np.int64)[0]
    return table


def count_chunks(df: DataFrame, count_fn: Count, n_cells: int) -> DataFrame:
    """Fill a table of ``n_cells`` integers per partition using ``count_fn``, then sum the tables in two shuffles.

    Return one row per non-zero chunk, with its ``start`` offset and its ``cells`` as compressed int64 values.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_cells, np.int64)
        count_fn(batches, table)
        for start in range(0, n_cells, CHUNK_CELLS):
            chunk = table[start : start + CHUNK_CELLS]
            if chunk.any():
                yield _chunk_row(start, chunk)

    merge_group = floor(spark_partition_id() / TABLES_PER_MERGE)
    chunks = df.mapInArrow(count_partition, _CHUNKS).withColumn("group", merge_group)
    for keys in (["start", "group"], ["start"]):
        chunks = (
            chunks.repartition(*keys)
            .sortWithinPartitions("start")
            .mapInArrow(_sum_chunks, _CHUNKS)
        )
    return chunks


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["start"].to_pylist(), batch["cells"])
    )
    for start, group in groupby(chunks, lambda pair: pair[0]):
        yield _chunk_row(
            start,
            sum(decompress_columns(chunk.as_py(), np.int64)[0] for _, chunk in group),
        )


def _chunk_row(start: int, chunk: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "cells": [compress_columns(chunk)]})
