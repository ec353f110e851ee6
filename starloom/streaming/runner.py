"""Write a stream to a warehouse with one commit per micro-batch.

Feed data can arrive arbitrarily late, so no watermark could safely evict state. Job state is
therefore stored in warehouse tables rather than executor memory, and is committed atomically with
the job's output and the batch id. A batch replayed after a restart is skipped if it was already
committed and reprocessed otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import Table
from starloom.sources.warehouse import Load, Snapshot, Warehouse
from starloom.storage import generate_unique_name


@dataclass(frozen=True)
class Pace:
    """Trigger and retention settings. By default a stream processes all available data and then stops.

    With an ``interval`` such as ``"5 minutes"`` it keeps running. ``files_per_batch`` splits a backlog
    into multiple micro-batches. A running stream deletes obsolete data written before its last
    ``keep_versions`` batches, so readers must finish within that retention window.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    keep_versions: int = 100


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, pace: Pace
) -> DataFrame:
    """Read an input table as a stream of the Parquet files arriving in its directory."""
    reader = spark.readStream.schema(table.ddl)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # By default Spark skips files over a week older than the newest one. The glob also supports single-file tables.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{table.name}.parquet}}"
    )


def run_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    pace: Pace,
    prepare: Callable[[Load], object],
    apply_batch: Callable[[Load, DataFrame], object],
) -> Snapshot:
    """Create the tables once with ``prepare``, apply each batch exactly once, and return the final snapshot.

    The checkpoint location is stored in the warehouse, so rebuilding the warehouse also resets the stream.
    """
    with warehouse.load() as load:
        if name not in load.streams:
            prepare(load)
            load.streams[name] = {
                "checkpoint": f"_checkpoints/{name}-{generate_unique_name()}",
                "last_batch": -1,
            }
        checkpoint = f"{warehouse.root}/{load.streams[name]['checkpoint']}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.load() as load:
            last_batch = load.streams[name]["last_batch"]
            if batch_id == last_batch:
                return
            if batch_id != last_batch + 1:
                raise RuntimeError(
                    f"{checkpoint} is at batch {batch_id}, but the tables are at batch {last_batch}"
                )
            apply_batch(load, batch_df)
            load.streams[name]["last_batch"] = batch_id
        if load.version % pace.keep_versions == 0:
            warehouse.reclaim(pace.keep_versions)

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    return warehouse.snapshot()
