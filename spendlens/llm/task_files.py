"""Direct access to a shared directory from Spark tasks, using Arrow file systems.

The directory may be on a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import re
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spendlens.storage import files


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), ":/@"))


def get_partition_id() -> int:
    """Return the current task's partition id, which is stable across retries."""
    return TaskContext.get().partitionId()


def write_task_rows(rows: DataFrame, output_dir: str) -> str:
    """Write rows to a new directory, partitioned by the consuming ``task``, and return its URI.

    This lets each partition of a large table load a few extra rows when it is rescanned, avoiding
    the shuffle of that table that a join would require.
    """
    rows.repartition("task").write.partitionBy("task").parquet(
        output_dir, compression="zstd"
    )
    return files.make_folder(rows.sparkSession, output_dir)


def read_task_rows(uri: str) -> list[pa.Table]:
    """Read the rows that ``write_task_rows`` wrote for the current task."""
    file_system, base_dir = resolve_filesystem(uri)
    selector = fs.FileSelector(
        f"{base_dir}/task={get_partition_id()}", allow_not_found=True
    )
    return [
        pq.ParquetFile(entry.path, filesystem=file_system).read(use_threads=False)
        for entry in file_system.get_file_info(selector)
        if entry.extension == "parquet"
    ]
