"""Materialize intermediate results to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendlens.storage import files

BYTES_PER_TASK = 128 * 1024**2

_scope_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="spendlens-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return (root or _get_process_temp_dir().name).rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/spendlens/{prefix}-{uuid.uuid4().hex}"


def scoped_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a ``scratch_path`` that is removed when the active ``scratch_scope`` exits, if any."""
    return _track_path(scratch_path(spark, prefix), _scope_paths.get())


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to scratch and read it back.

    This truncates the lineage and gives Spark accurate size statistics: joins broadcast the result
    if it is under ``spark.sql.autoBroadcastJoinThreshold``, or else shuffle with skew handling.
    """
    return _materialize_to_scratch(rows, _scope_paths.get())


def _materialize_to_scratch(
    rows: DataFrame, tracked_paths: list[str] | None
) -> DataFrame:
    spark = rows.sparkSession
    path = _track_path(scratch_path(spark, "rows"), tracked_paths)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _track_path(path: str, tracked_paths: list[str] | None) -> str:
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, remove the directories that ``materialize`` created inside the block.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    parent_paths = _scope_paths.get()
    tracked_paths = []
    token = _scope_paths.set(tracked_paths)
    try:
        yield lambda rows: _materialize_to_scratch(rows, parent_paths)
    finally:
        _scope_paths.reset(token)
        for path in tracked_paths:
            files.remove_folder(spark, path)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Prepare a join side that is usually small, such as an aggregate of a large table.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side of
    the join before runtime statistics are available. Unless the estimate is already small enough
    to broadcast, materialize the rows so that the join strategy is based on their actual size.
    """
    return rows if can_broadcast(rows) else materialize(rows)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to process if a scan would leave some cores idle."""
    return (
        rows
        if saturates_cores(rows)
        else rows.repartition(_get_default_parallelism(rows))
    )


def saturates_cores(rows: DataFrame) -> bool:
    """Return whether scanning the DataFrame gives every core a full-sized task."""
    return estimate_size_bytes(rows) >= _get_default_parallelism(rows) * BYTES_PER_TASK


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are known to fit under ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate from ``explain("cost")``; for stored data, this is the file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
