"""Run NumPy and Arrow code in Spark tasks on chunks of bounded size."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import repeat
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaywatch.llm.corpus import with_struct_fields
from quaywatch.scratch import new_scratch_path
from quaywatch.sources import files

# Default chunk size limit, in bytes of text or list elements.
CHUNK_SIZE = 4 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, as `--py-files` would."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark)}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(context)


def _value_lengths(values: pa.Array) -> list[int]:
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_pylist()
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch],
    size_col: str,
    max_size: int = CHUNK_SIZE,
    max_rows: int = 100_000,
    key: str | None = None,
) -> Batches:
    """Rechunk rows, starting a new chunk when `key` changes or a limit would be exceeded.

    A row's size is the length of its `size_col` value, and an oversized row gets its own chunk.
    Chunk boundaries depend only on the rows, not on the input batch boundaries.
    """
    buffered = []
    chunk_size = 0
    row_count = 0
    last_key = None
    for batch in batches:
        start = 0
        keys = batch[key].to_pylist() if key else repeat(None)
        for row_index, (row_size, row_key) in enumerate(
            zip(_value_lengths(batch[size_col]), keys)
        ):
            if row_count and (
                chunk_size + row_size > max_size
                or row_count >= max_rows
                or row_key != last_key
            ):
                yield pa.concat_batches([*buffered, batch[start:row_index]])
                buffered = []
                chunk_size = 0
                row_count = 0
                start = row_index
            chunk_size = chunk_size + row_size
            row_count = row_count + 1
            last_key = row_key
        buffered.append(batch[start:])
    if row_count:
        yield pa.concat_batches(buffered)


def _release_memory() -> None:
    """Release unused Arrow memory, which an idle worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, schema_ddl: str, func: Callable[[Batches], Iterable[Sequence]]
) -> DataFrame:
    """Apply `func` to each partition. It must yield output batches as one array per column."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for arrays in func(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame, value: Column, schema_ddl: str, func: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `func` to chunks of `value`, a string or array column.

    Only `value` is sent to the Python workers. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in rechunk_batches([pa.record_batch({"value": array})], "value"):
                results = list(func(chunk["value"]))
                yield pa.record_batch(results, schema=arrow_schema).to_struct_array()
        _release_memory()

    return with_struct_fields(df, arrow_udf(compute_columns, schema)(value))
