"""Hadoop FileSystem helpers for listing paths, small-file I/O and replacing directories."""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host, for use outside this session."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"{source} could not be renamed to {target}")


def _new_sibling_path(folder: str, sibling_dir: str) -> str:
    parent, name = posixpath.split(folder)
    return posixpath.join(parent, sibling_dir, f"{name}-{uuid4().hex}")


def archive_folder(spark: SparkSession, folder: str) -> None:
    """Move `folder`, if it exists, into a sibling `_replaced` directory that readers ignore."""
    if exists(spark, folder):
        _move(spark, folder, _new_sibling_path(folder, "_replaced"))


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces `folder` on success, or `folder` itself if it does not exist."""
    if not exists(spark, folder):
        yield folder
        return
    staging_path = _new_sibling_path(folder, "_drafts")
    yield staging_path
    archive_folder(spark, folder)
    _move(spark, staging_path, folder)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing a hidden temporary file and renaming it."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was already written by another job")


def read_record(spark: SparkSession, path: str) -> dict:
    """Read a JSON record written by `write_record`."""
    return json.loads(read_bytes(spark, path))


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write a record to a new JSON file."""
    write_bytes(spark, path, json.dumps(record).encode())
