"""Read and write WACZ packages: ZIP files containing WARC files (not recompressed) and an index.

Packages are never extracted. `read_index` turns their directories and indexes into a DataFrame of
byte ranges that can be filtered as usual, and `read_records` fetches only those ranges.
"""

import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import islice
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile, ZipInfo

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    sha2,
    shiftright,
    when,
)

from quaywatch.domain import DEFAULT_RUN_TS
from quaywatch.llm import task_files, warc, zip_directory
from quaywatch.llm.workers import Batches, rechunk_batches, map_batches
from quaywatch.operators.skew import dimension_join, get_shuffle_partitions
from quaywatch.scratch import materialize

PACKAGE_BYTES = 64 * 1024 * 1024
MIN_REVISIT_BYTES = 100

INDEX_SCHEMA = (
    "package string, offset long, length long, url string, mime string, digest string"
)
RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to_record string, url string, "
    "captured_at string, declared_digest string, declared_bytes long, payload binary"
)

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEXED_TYPES = ("response", "revisit", "resource")
_INDEX_ROWS_PER_BATCH = 10_000

# Records that start in the same split of a package go to the same task. Their reads are coalesced
# into one request unless the gap between them exceeds `_MAX_GAP_BYTES`.
_READ_SPLIT_BITS = 22
_MAX_GAP_BYTES = 64 * 1024


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the `warc.Capture` columns. Only digests are shuffled to find duplicate payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    by_digest = hashed_df.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    duplicate_digests = materialize(digest_stats.filter("copies > 1").drop("copies"))
    original_id = when(~col("page_id").eqNullSafe(col("first_id")), col("first_id"))
    captures = dimension_join(
        hashed_df, duplicate_digests, "digest", "left"
    ).withColumns(
        {
            "original_id": original_id,
            "payload": when(original_id.isNull(), col("payload")),
        }
    )
    return captures.select(*warc.Capture._fields)


def _build_package(
    name: str, captures: Iterable[warc.Capture], captured_at: datetime
) -> bytes:
    records, index = io.BytesIO(), []
    pages = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    for capture in captures:
        offset = records.tell()
        length = records.write(warc.write_record(capture, captured_at))
        index.append(
            warc.format_index_line(
                capture, captured_at, f"{name}.warc.gz", offset, length
            )
        )
        pages.append({"url": capture.target, "ts": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"})
    members = {
        f"archive/{name}.warc.gz": records.getvalue(),
        "indexes/index.cdxj": "".join(sorted(index)).encode(),
        "pages/pages.jsonl": "".join(
            f"{json.dumps(page)}\n" for page in pages
        ).encode(),
    }
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "hash": f"sha256:{hashlib.sha256(content).hexdigest()}",
            "bytes": len(content),
        }
        for path, content in members.items()
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    members["datapackage.json"] = json.dumps(manifest).encode()

    package = io.BytesIO()
    with ZipFile(package, "w") as zip_file:
        for path, content in members.items():
            method = ZIP_STORED if path.endswith(".gz") else ZIP_DEFLATED
            zip_file.writestr(ZipInfo(path), content, method)
    return package.getvalue()


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = DEFAULT_RUN_TS,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write one record per page to a new folder, with about `package_bytes` of HTML per package.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as
    a response and the others as revisits of it. Task retries are idempotent.

    A null `html` is treated as empty, and page size is unlimited. Rows that tie for the smallest
    id, such as duplicate rows, are all responses, and a revisit never references a null id. A null
    or empty `url` is read back as null. Other columns are ignored. Empty input produces a folder
    with no packages.
    """
    folder = task_files.require_empty_folder(pages.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[tuple]:
        for chunk_index, chunk in enumerate(
            rechunk_batches(batches, "payload", package_bytes)
        ):
            name = f"{TaskContext.get().partitionId():08d}-{chunk_index:06d}"
            columns = ((value.as_py() for value in column) for column in chunk.columns)
            package = _build_package(name, map(warc.Capture, *columns), captured_at)
            task_files.publish(f"{folder}/{name}.wacz", package)
            yield [f"{name}.wacz"], [len(chunk)]

    sorted_df = _build_captures(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    map_batches(
        sorted_df, "package string, records long", write_partition
    ).write.parquet(f"{folder}/written")


def _decompress_gzip_stream(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_index_entries(
    read: task_files.RangeReader, member: zip_directory.Member
) -> Iterator[dict]:
    chunks = zip_directory.stream_member(read, member)
    lines = _iter_lines(
        _decompress_gzip_stream(chunks) if member.name.endswith(".gz") else chunks
    )
    entries = (json.loads(line.split(b" ", 2)[-1]) for line in lines if line.strip())
    return (entry for entry in entries if "offset" in entry)


def _scan_warc_entries(
    read: task_files.RangeReader, member: zip_directory.Member
) -> Iterator[dict]:
    """Generate index entries for a WARC file by scanning it in full."""
    offset = 0
    for data in warc.split_records(zip_directory.stream_member(read, member)):
        record = warc.parse_record(data)
        location = {"filename": member.name, "offset": offset, "length": len(data)}
        if record.record_type in _INDEXED_TYPES:
            yield {**location, "url": record.url, "digest": record.declared_digest}
        offset += len(data)


def _iter_index_rows(
    package: str, read: task_files.RangeReader, file_size: int
) -> Iterator[tuple]:
    members = list(zip_directory.list_members(read, file_size))
    archives = {
        posixpath.basename(member.name): member
        for member in members
        if member.name.startswith("archive/")
    }
    data_offsets = {}

    def to_index_row(entry: dict) -> tuple:
        name = posixpath.basename(entry["filename"])
        if name not in archives or archives[name].method != zip_directory.STORED:
            raise ValueError(f"{package} does not hold {name} as a stored member")
        if name not in data_offsets:
            data_offsets[name] = zip_directory.data_offset(read, archives[name])
        offset = int(entry["offset"])
        length = int(entry["length"])
        if not 0 <= offset < offset + length <= archives[name].stored_size:
            raise ValueError(f"The index of {package} points outside {name}")
        return (
            package,
            data_offsets[name] + offset,
            length,
            *map(entry.get, ("url", "mime", "digest")),
        )

    for member in members:
        if member.name.endswith(_INDEX_SUFFIXES):
            yield from map(to_index_row, _read_index_entries(read, member))
    for name, member in archives.items():
        if name not in data_offsets and name.endswith(_WARC_SUFFIXES):
            yield from map(to_index_row, _scan_warc_entries(read, member))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the byte range, `url`, `mime` and `digest` of each indexed record in a WACZ folder.

    Indexes may be stored, deflated or gzipped. An unindexed WARC file is scanned once instead, and
    its rows have a null `mime`. Corrupt packages and packages that recompress their WARC files
    raise an error.
    """

    def list_records(batches: Batches) -> Iterator[Iterable]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with task_files.range_reader(file["path"]) as read:
                rows = _iter_index_rows(file["path"], read, file["length"])
                while batch_rows := list(islice(rows, _INDEX_ROWS_PER_BATCH)):
                    yield zip(*batch_rows)

    packages = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder)
    )
    return map_batches(packages.select("path", "length"), INDEX_SCHEMA, list_records)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and parse the records referenced by rows from `read_index`. See `warc.Record`.

    Only the index is shuffled, and large packages are split across multiple tasks.
    """

    def fetch_records(batches: Batches) -> Iterator[Iterable]:
        for chunk in rechunk_batches(batches, "package", key="stretch"):
            starts = chunk["offset"].to_numpy()
            ends = starts + chunk["length"].to_numpy()
            gap_indices = np.flatnonzero(starts[1:] - ends[:-1] > _MAX_GAP_BYTES) + 1
            with task_files.range_reader(chunk["package"][0].as_py()) as read:
                for ranges in np.split(np.column_stack([starts, ends]), gap_indices):
                    base_offset = int(ranges.min())
                    data = read(base_offset, int(ranges.max()) - base_offset)
                    yield zip(
                        *(
                            warc.parse_record(data[start:end])
                            for start, end in ranges - base_offset
                        )
                    )

    split_key = concat_ws(" ", shiftright("offset", _READ_SPLIT_BITS), "package").alias(
        "stretch"
    )
    ranges_df = index.select("package", "offset", "length", split_key)
    # Set the partition count explicitly: index rows are tiny, so sizing by bytes gives too few tasks.
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(index.sparkSession), "stretch"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("stretch", "offset"),
        RECORD_SCHEMA,
        fetch_records,
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract `page_id` from a record id written by `write_archives`, or null if there is none."""
    return regexp_extract(record_id_col, warc.PAGE_ID_PATTERN, 1).try_cast("long")
