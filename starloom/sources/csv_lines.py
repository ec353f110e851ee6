"""Read CSV files into a DataFrame of logical lines, the input to the CSV loads.

A quoted field may contain line breaks, so a task that starts in the middle of a file cannot know
whether it is inside quotes. Spark's ``multiLine`` mode therefore reads each file in a single task.
Here, a first pass validates each split under both quote states and emits one row per split. Combining
those rows in order resolves each split's initial state and first line number. A second pass then
writes the lines, shuffling only the few that span a batch boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.csv_cursor import ParserState
from starloom.storage import ScratchSpace

_PARSER_STATE_TYPE = "struct<in_quotes: boolean, lines: bigint, undecodable_line: bigint, malformed_line: bigint>"
_VALIDATED_SPLITS_SCHEMA = (
    f"path string, start bigint, split bigint, cursors array<{_PARSER_STATE_TYPE}>"
)
_FILES_SCHEMA = pa.schema(
    {"file_id": "int64", "path": "string", "status": "string", "fault_line": "int64"}
)
_LINE_PARTS_SCHEMA = "file_id bigint, line_no bigint, line_text string, part bigint"
# A part ID packs the split's index in the file (high bits) and the batch's index in the split (low bits).
_BATCH_BITS = 32


class CsvLines(NamedTuple):
    """Logical CSV lines and per-file read status.

    ``lines`` has the columns ``file_id``, ``line_no`` and ``line_text``. ``files`` maps each ``file_id``
    to its ``path`` and ``status``: ``read`` on success, otherwise ``encoding`` or ``malformed``, with
    the first failing line in ``fault_line``.
    """

    lines: DataFrame
    files: DataFrame


def read_csv_lines(spark: SparkSession, path: str, scratch: ScratchSpace) -> CsvLines:
    """Read CSV lines from a file, directory or glob pattern. Supports LF, CRLF and CR line endings.

    File IDs are assigned in path order, and line numbers start at 1. A file that is not UTF-8, or has
    a stray or unclosed quote, yields only a line 0 with null text, which every load rejects.
    Files are split across tasks at line feeds, so a file without any is read by a single task.
    """
    physical_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "concat(binary(value), X'0A') AS data",
    )
    schema = to_arrow_schema(StructType.fromDDL(_VALIDATED_SPLITS_SCHEMA))
    file_statuses, starts = _resolve_split_starts(
        physical_lines.mapInArrow(
            partial(_validate_splits, schema=schema), _VALIDATED_SPLITS_SCHEMA
        ).toArrow()
    )
    files = spark.createDataFrame(file_statuses)
    parts = scratch.keep(
        physical_lines.select("split", "data").mapInArrow(
            partial(_read_splits, starts=starts), _LINE_PARTS_SCHEMA
        )
    )
    sorted_texts = sort_array(collect_list(struct("part", "line_text")))["line_text"]
    partial_lines = parts.where("part IS NOT NULL")
    merged_lines = partial_lines.groupBy("file_id", "line_no").agg(
        array_join(sorted_texts, "").alias("line_text")
    )
    placeholder_lines = files.where("status <> 'read'").selectExpr(
        "file_id", "0L", "string(NULL)"
    )
    return CsvLines(
        parts.where("part IS NULL")
        .drop("part")
        .union(scratch.keep(merged_lines.union(placeholder_lines))),
        files,
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        return (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )

    return groupby(
        (chunk for batch in batches for chunk in slice_by_split(batch)),
        lambda chunk: chunk["split"][0].as_py(),
    )


def _to_byte_array(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["data"].cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def _validate_splits(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for _, split_batches in _group_by_split(batches):
        states = ParserState(in_quotes=False), ParserState(in_quotes=True)
        for batch in split_batches:
            for state in states:
                state.check(_to_byte_array(batch))
        (split_metadata,) = batch[:1].drop_columns("data").to_pylist()
        yield pa.RecordBatch.from_pylist(
            [split_metadata | {"cursors": list(map(asdict, states))}], schema
        )


def _resolve_split_starts(validated_splits: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the file status table, and the position and initial parser state of each split of a readable file."""
    files, starts = [], []
    sorted_splits = validated_splits.sort_by(
        [("path", "ascending"), ("start", "ascending")]
    ).to_pylist()
    for file_id, (path, splits) in enumerate(
        groupby(sorted_splits, lambda split: split["path"]), start=1
    ):
        state, file_split_starts = ParserState(), []
        for split_index, split in enumerate(splits):
            file_split_starts.append(
                (split["split"], file_id, split_index, state.in_quotes, state.lines)
            )
            state.skip(ParserState(**split["cursors"][state.in_quotes]))
        status, error_line = state.verdict()
        files.append(
            {
                "file_id": file_id,
                "path": path,
                "status": status,
                "fault_line": error_line,
            }
        )
        starts += file_split_starts if status == "read" else []
    return pa.Table.from_pylist(files, _FILES_SCHEMA), np.array(
        starts, np.int64
    ).reshape(-1, 5)


def _read_splits(
    batches: Iterable[pa.RecordBatch], starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of the readable files. ``part`` orders a line's fragments and is null for a complete line."""
    for split_id, split_batches in _group_by_split(batches):
        for _, file_id, split_index, in_quotes, line_offset in starts[
            starts[:, 0] == split_id
        ].tolist():
            state = ParserState(bool(in_quotes), line_offset)
            for part_id, batch in enumerate(split_batches, split_index << _BATCH_BITS):
                first_line_no = state.lines + 1
                starts_in_quotes = state.in_quotes
                texts = state.read(_to_byte_array(batch))
                is_complete = np.ones(len(texts), bool)
                is_complete[0] &= not starts_in_quotes
                is_complete[-1] &= not state.in_quotes
                key_columns = {
                    "file_id": np.full(len(texts), file_id),
                    "line_no": first_line_no + np.arange(len(texts)),
                }
                part_ids = pa.array(np.full(len(texts), part_id), mask=is_complete)
                yield pa.record_batch(
                    {**key_columns, "line_text": texts, "part": part_ids}
                )
