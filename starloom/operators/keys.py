"""Generate gapless sequential ids without a single-partition window.

Rows are numbered within each partition, then offset by the row count of the preceding partitions. Only one
count per partition is collected, regardless of data size, and the rows themselves are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from starloom.operators.joins import union_all
from starloom.operators.lookups import join_lookup
from starloom.session import get_shuffle_partitions
from starloom.storage import ScratchSpace

# monotonically_increasing_id stores the row offset in these low bits and the partition id in the upper bits.
ROW_BITS = 33


def number_rows(
    df: DataFrame, id_col: str, scratch: ScratchSpace, first_id: int = 1
) -> DataFrame:
    """Assign gapless ids in the current row order; sort the input first to control that order.

    The rows are materialised, so the ids are stable across reads.
    """
    stored_df = scratch.keep(
        df.select(monotonically_increasing_id().alias(id_col), "*")
    )
    partition_id = _extract_partition_id(col(id_col))
    counts = _aggregate_by_partition(stored_df, partition_id, count("*"))
    return stored_df.withColumn(
        id_col,
        _extract_row_offset(col(id_col))
        + _lookup_by_index(accumulate(counts, initial=first_id), partition_id),
    )


def number_for_writing(df: DataFrame, id_col: str, first_id: int = 1) -> DataFrame:
    """Assign gapless ids to rows that are about to be written, without materialising them first.

    The plan's final stage runs once to count the rows per partition, unless there is only one partition.
    The write then reuses its shuffle files and range bounds, so each partition gets the same rows.
    If a partition still gets extra rows, their ids are null instead of overlapping another partition's.
    """
    spark = df.sparkSession
    rdd = df._jdf.queryExecution().toRdd()
    rdd_df = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, df._jdf.schema(), False),
        spark,
    )
    if rdd.getNumPartitions() <= 1:
        return rdd_df.select(
            (monotonically_increasing_id() + first_id).alias(id_col), "*"
        )
    partition_id = spark_partition_id()
    offsets = list(
        accumulate(
            _aggregate_by_partition(rdd_df, partition_id, count("*")), initial=first_id
        )
    )
    row_id = _extract_row_offset(monotonically_increasing_id()) + _lookup_by_index(
        offsets, partition_id
    )
    numbered_df = rdd_df.select(row_id.alias(id_col), "*")
    return numbered_df.withColumn(
        id_col,
        when(col(id_col) < _lookup_by_index(offsets[1:], partition_id), col(id_col)),
    )


def add_running_totals(
    df: DataFrame, value_col: str, output_col: str, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return ``df`` with the exclusive running total of ``value_col`` in current row order, and the grand total."""
    stored_df = scratch.keep(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = _extract_partition_id(col(output_col))
    offsets = list(
        accumulate(
            _aggregate_by_partition(stored_df, partition_id, F.sum(value_col)),
            initial=0,
        )
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy(partition_id).orderBy(output_col)
    ) - col(value_col)
    return (
        stored_df.withColumn(
            output_col, local_total + _lookup_by_index(offsets, partition_id)
        ),
        offsets[-1],
    )


def add_line_index(
    df: DataFrame, index_col: str, scratch: ScratchSpace, min_task_rows: int = 1 << 20
) -> DataFrame:
    """Sort rows by ``file_id`` and ``line_no``, and replace those columns with a zero-based index.

    The input is computed once. Row counts per block of lines determine each block's start offset and
    target partition, so rows are shuffled and sorted only once and no sampling is needed.
    """
    sort_columns = ["file_id", "line_no"]
    stored_df = scratch.keep(
        df.withColumn("block", floor(col("line_no") / max(min_task_rows // 16, 1)))
    )
    counts = stored_df.groupBy("file_id", "block").count().orderBy("file_id", "block")
    blocks, total = add_running_totals(counts, "count", "start", scratch)
    rows_per_task = max(
        min_task_rows, total // get_shuffle_partitions(df.sparkSession) + 1
    )
    blocks = blocks.withColumn("task", floor(col("start") / rows_per_task).cast("int"))
    window = Window.partitionBy("task")
    blocks = scratch.keep(
        blocks.select(
            "file_id", "block", "task", F.min("start").over(window).alias("start")
        )
    )
    partitioned_df = join_lookup(
        stored_df, blocks, ["file_id", "block"]
    ).repartitionById(total // rows_per_task + 1, "task")
    index = col("start") + row_number().over(window.orderBy(*sort_columns)) - 1
    return partitioned_df.select(
        index.alias(index_col), *df.drop(*sort_columns).columns
    )


def get_next_ids(columns: Sequence[str], tables: Iterable[DataFrame]) -> dict[str, int]:
    """Return the next id for each id column: its maximum across all tables plus one, or 1 if it has no values."""
    max_ids = union_all(tables).agg(*map(F.max, columns)).first()
    return {column: (max_id or 0) + 1 for column, max_id in zip(columns, max_ids)}


def _extract_partition_id(increasing_id: Column) -> Column:
    return shiftright(increasing_id, ROW_BITS).cast("int")


def _extract_row_offset(increasing_id: Column) -> Column:
    return increasing_id.bitwiseAND((1 << ROW_BITS) - 1)


def _aggregate_by_partition(
    df: DataFrame, partition_id: Column, aggregate: Column
) -> list[int]:
    totals = dict(df.groupBy(partition_id).agg(aggregate).collect())
    return [totals.get(index, 0) for index in range(max(totals, default=0) + 1)]


def _lookup_by_index(values: Iterable[int], index: Column) -> Column:
    # The JSON string is constant-folded into one array literal; a literal per partition would bloat the plan.
    return get(from_json(lit(json.dumps(list(values))), "array<bigint>"), index)
