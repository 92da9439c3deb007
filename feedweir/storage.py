"""File and directory helpers for any file system available to Spark. None of them deletes data."""

import posixpath
import uuid
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists as a file or directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create `directory` and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path`, since the catalog resolves relative paths against the warehouse."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_url(spark: SparkSession, path: str) -> str:
    """Normalize `path` to an absolute URL so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    url = urlsplit(file_system.makeQualified(hadoop_path).toUri().toASCIIString())
    return f"{url.scheme}://{url.netloc}{url.path.rstrip('/')}"


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equivalent or one is nested under the other."""
    shorter, longer = sorted(
        (to_url(spark, first) + "/", to_url(spark, second) + "/"), key=len
    )
    return longer.startswith(shorter)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file if it doesn't already exist."""

    def write_content(temp_path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    write_once(spark, path, write_content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file if it doesn't already exist."""
    write_bytes(spark, path, text.encode())


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> bool:
    """Create `path` atomically, and return whether this call created it.

    `write_fn` writes to a hidden temporary path next to `path`, which is then renamed. Readers
    ignore temporary output from failed attempts, and the call is a no-op if `path` already exists.
    Like a streaming checkpoint, this requires a file system with atomic renames.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        return False
    temp_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    write_fn(temp_path)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise OSError(
            f"could not publish {temp_path} as {path}; is another job writing there?"
        )
    return True
