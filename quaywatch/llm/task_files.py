"""File writes and range reads from within Spark tasks, on any filesystem that Arrow supports."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from quaywatch.sources import files

# Takes an offset and a length, and returns that byte range of a file.
RangeReader = Callable[[int, int], bytes]


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified path of `folder` for tasks. It must be empty to avoid mixing outputs."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def publish(path: str, content: bytes) -> None:
    """Write a hidden temporary file and rename it, so a failed task exposes no partial output."""
    fs, target = _resolve_filesystem(path)
    folder = target.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, target)


@contextmanager
def range_reader(path: str) -> Iterator[RangeReader]:
    """Open a file for byte-range reads. Reading past the end of the file raises an error."""
    fs, source = _resolve_filesystem(path)
    with fs.open_input_file(source) as file:

        def read(offset: int, length: int) -> bytes:
            content = file.read_at(length, offset)
            if len(content) != length:
                raise EOFError(f"{path} ends before byte {offset + length}")
            return content

        yield read
