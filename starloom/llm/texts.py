"""Helpers for applying vectorised functions to a text column in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.arrays import batch_slices

BLOCK_BYTES = 4 << 20
# Per-row overhead added to each text's size, so that a block of empty texts is bounded too.
ROW_BYTES = 64


def text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous blocks of up to ``BLOCK_BYTES``, or a single oversized text. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    for block_slice in batch_slices(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, BLOCK_BYTES
    ):
        yield texts[block_slice]
        # Arrow's pool would otherwise retain the memory freed after each block, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def blocks_of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the ``text`` column of a task's record batches in blocks."""
    for batch in batches:
        yield from text_blocks(batch["text"])


def compute_text_metrics(
    text: Column, metrics_fn: Callable[[pa.Array], Sequence], schema_ddl: str
) -> Column:
    """Compute a ``schema_ddl`` struct for each text. ``metrics_fn`` maps a block of texts to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def as_struct(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [as_struct(metrics_fn(block)) for block in text_blocks(texts)]
        )

    return measure_texts(text)


def row_key() -> Column:
    """Return a hash key that distinguishes rows with the same ``doc_id`` but different ``text``."""
    return xxhash64("doc_id", "text")


def nest_input_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` alongside the input columns, which are nested in a ``row`` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *columns)
