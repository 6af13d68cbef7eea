"""Small-file I/O and directory listings for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the non-hidden names in a directory. A missing directory yields nothing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith((".", "_")))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names from ``iter_names`` as a sorted list."""
    return sorted(iter_names(spark, folder))


def list_empty_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Return the path and modification time (ms) of each non-hidden, zero-byte file at a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return [
        (entry.getPath().toString(), entry.getModificationTime())
        for entry in fs.listStatus(hadoop_path)
        if not entry.getLen()
        and entry.isFile()
        and entry.getPath().getName()[0] not in "._"
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file via a temp file and rename, so partial writes are never visible."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer created {path} first")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use on directories the caller created and named."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toString()
