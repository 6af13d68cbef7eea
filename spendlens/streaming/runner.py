"""Shared streaming utilities: file sources, triggers and idempotent batch processing.

A job stores its checkpoint and tables in one folder. On restart, Spark replays the last batch
with the same ID, and any table that has already committed that ID skips it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendlens.schema import INPUT_SCHEMAS
from spendlens.storage import files
from spendlens.storage.scratch import estimate_size_bytes, scratch_scope
from spendlens.storage.table import Table

MAX_BYTES_PER_BATCH = 256 * 1024**3

# Default bucket count for streaming tables. Aim for about 1 GB per bucket.
NUM_BUCKETS = 32

# Number of batches to retain superseded files for, so that active readers can finish.
GRACE_BATCHES = 3


def watch(
    spark: SparkSession,
    path: str,
    input_name: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``, using the schema for ``input_name``."""
    if files.is_file(spark, path):
        # The file source only accepts a directory or a glob pattern.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    # By default Spark ignores files a week older than the newest, which can skip copied files.
    reader = spark.readStream.schema(INPUT_SCHEMAS[input_name]).option(
        "maxFileAge", "36500d"
    )
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def replay_table(
    spark: SparkSession, path: str, input_name: str, min_batches: int
) -> DataFrame:
    """Stream a stored table in at least ``min_batches`` batches, if file boundaries allow."""
    size_bytes = estimate_size_bytes(
        spark.read.schema(INPUT_SCHEMAS[input_name]).parquet(path)
    )
    return watch(
        spark, path, input_name, min(size_bytes // min_batches + 1, MAX_BYTES_PER_BATCH)
    )


def start(
    stream: DataFrame,
    folder: str,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or ``availableNow`` if unset."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            apply_batch(batch_df, batch_id)

    return (
        _build_stream_writer(stream, folder, every)
        .outputMode(output_mode)
        .foreachBatch(run_batch)
        .start()
    )


def start_append_stream(
    stream: DataFrame,
    folder: str,
    table_name: str,
    partition_by: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that appends to a partitioned Parquet table, triggered as in ``start``."""
    writer = (
        _build_stream_writer(stream, folder, every)
        .format("parquet")
        .partitionBy(partition_by)
    )
    return writer.start(f"{folder}/{table_name}")


def _build_stream_writer(
    stream: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(**trigger)


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether the batch is newer than the last ``batch_id`` committed to the table."""
    return table.notes().get("batch_id", -1) < batch_id


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for multiple writes and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
