"""Tests for WACZ ZIP directories, indexes, revisits and range reads. All pages are synthetic."""

import gzip
import io
import json
import zipfile
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from quaywatch.llm import warc, zip_directory
from quaywatch.llm.queries import web_archive_round_trip
from quaywatch.llm.queries_sql import ARCHIVED_RECORDS
from quaywatch.llm.web_archives import (
    extract_page_id,
    read_index,
    read_records,
    write_archives,
)
from tests.builders import create_df
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
    write_tables,
)

PAGE_COLUMNS = "page_id long, html string, url string"

EDGE_CASE_PAGES = [
    *EDGE_CASE_ROWS,
    *((n, "é" * 50) for n in (203, 201, 202)),
    *((n, "x" * 99) for n in (301, 302)),
    (400, "\r\n\r\nWARC/1.1\r\nPK\x05\x06", "https://a.test/ \r\nWARC-Type: revisit"),
]


def build_zip(
    members: dict[str, tuple], comment: bytes = b"", wide: bool = False
) -> bytes:
    """Build an in-memory ZIP archive. `wide` forces ZIP64 sizes, offsets and end record."""
    buffer = io.BytesIO()
    zip64_limit = 1 if wide else zipfile.ZIP64_LIMIT
    with patch.object(zipfile, "ZIP64_LIMIT", zip64_limit), zipfile.ZipFile(
        buffer, "w"
    ) as zip_file:
        zip_file.comment = comment
        for name, (content, compression) in members.items():
            zip_file.writestr(name, content, compression)
    return buffer.getvalue()


def read_zip_members(archive: bytes) -> dict[str, bytes]:
    def read_range(offset: int, length: int) -> bytes:
        return archive[offset : offset + length]

    members = zip_directory.list_members(read_range, len(archive))
    return {
        member.name: b"".join(zip_directory.stream_member(read_range, member))
        for member in members
    }


@pytest.mark.parametrize("wide", [False, True])
def test_reads_members_when_comment_contains_end_record_signature(wide):
    members = {
        "a": (b"", 0),
        "霧/b": (b"stored" * 9, 0),
        "c": (b"deflated" * 300_000, 8),
    }
    archive = build_zip(members, comment=b"PK\x05\x06" + bytes(30), wide=wide)
    assert (b"PK\x06\x06" in archive) == wide
    assert read_zip_members(archive) == {
        name: content for name, (content, _) in members.items()
    }
    assert read_zip_members(build_zip({})) == {}


def test_rejects_corrupt_archives():
    archive = build_zip({"a": (b"content", zipfile.ZIP_STORED)})
    for corrupt_archive in (b"", archive[:-3], archive.replace(b"content", b"CONTENT")):
        with pytest.raises(ValueError):
            read_zip_members(corrupt_archive)


def test_sample_pages_round_trip(spark, medium_dir):
    assert_matches_sql(
        web_archive_round_trip(spark, medium_dir), ARCHIVED_RECORDS, medium_dir
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_round_trip_without_broadcast_joins(
    spark, tmp_path, at_scale, pages
):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_COLUMNS, pages), "digest", "payload", "first_id"
    )
    data_dir = write_tables(tmp_path, pages=pages_df)
    records = web_archive_round_trip(spark, data_dir, f"{tmp_path}/archives of 100%")
    assert_matches_sql(records, ARCHIVED_RECORDS, data_dir)


def test_packages_open_with_zipfile_and_only_requested_records_are_read(
    spark, tmp_path
):
    pages = [(n, prose(n % 20, 60), f"https://www.site.test/{n}") for n in range(30)]
    single_partition_df = create_df(spark, PAGE_COLUMNS, pages).coalesce(1)
    write_archives(single_partition_df, str(tmp_path), package_bytes=3_000)
    packages = sorted(tmp_path.glob("*.wacz"))
    with zipfile.ZipFile(packages[-1]) as zip_file:
        resources = json.loads(zip_file.read("datapackage.json"))["resources"]
        assert len(packages) > 2 and zip_file.testzip() is None
        assert (
            gzip.decompress(zip_file.read(resources[0]["path"])).count(
                b"WARC-Type: revisit"
            )
            == 10
        )

    index = read_index(spark, str(tmp_path))
    # Deliberately corrupt the first record. The adjacent record must remain readable.
    corrupt_entry = index.filter("url LIKE '%/0'").first()
    content = bytearray(packages[0].read_bytes())
    content[corrupt_entry.offset : corrupt_entry.offset + corrupt_entry.length] = bytes(
        corrupt_entry.length
    )
    packages[0].write_bytes(content)
    records = read_records(index.filter("url LIKE '%/1' OR url LIKE '%/21'"))
    assert_rows_equal(
        records.select("url", "payload", extract_page_id("refers_to_record")),
        [(pages[1][2], pages[1][1].encode(), None), (pages[21][2], None, 1)],
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGE_COLUMNS, []), str(tmp_path))


def write_external_package(output_dir: Path, warc_compression: int) -> str:
    """Write a package with a gzipped WARC, an uncompressed WARC and a two-member gzip index."""
    members = {}
    index = b""
    timestamp = datetime(2024, 1, 1)
    for name, unpack in {"a.warc.gz": bytes, "b.warc": gzip.decompress}.items():
        capture = warc.Capture(
            1, f"https://{name}.test/", "00", len(name), None, name.encode()
        )
        record = unpack(warc.write_record(capture, timestamp))
        members[f"archive/{name}"] = (bytes(5) + record, warc_compression)
        index += gzip.compress(
            warc.format_index_line(capture, timestamp, name, 5, len(record)).encode()
        )
    members["indexes/index.cdx.gz"] = (index, zipfile.ZIP_STORED)
    (output_dir / "other.wacz").write_bytes(build_zip(members, wide=True))
    return str(output_dir)


def test_reads_zip64_package_with_gzipped_index(spark, tmp_path):
    records = read_records(
        read_index(spark, write_external_package(tmp_path, zipfile.ZIP_STORED))
    )
    assert_rows_equal(records.select("payload"), [(b"a.warc.gz",), (b"b.warc",)])


def build_warc_records(*payloads: bytes) -> list[bytes]:
    captures = (
        warc.Capture(1, None, "00", len(payload), None, payload) for payload in payloads
    )
    return [warc.write_record(capture, datetime(2024, 1, 1)) for capture in captures]


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress])
def test_splits_records_regardless_of_chunk_boundaries(unpack):
    payloads = b"", b"\r\n\r\nWARC/1.1\r\n\x1f\x8b", prose(1, 5_000).encode(), b"last"
    records = list(map(unpack, build_warc_records(*payloads)))
    warc_bytes = b"".join(records)
    for chunk_size in (1, 7, 4_096, len(warc_bytes)):
        chunks = (
            warc_bytes[i : i + chunk_size]
            for i in range(0, len(warc_bytes), chunk_size)
        )
        assert list(warc.split_records(chunks)) == records
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.split_records([warc_bytes[:-1]]))
    with pytest.raises(ValueError, match="gzipped together"):
        list(warc.split_records([gzip.compress(warc_bytes)]))


def test_reads_unindexed_warc_files(spark, tmp_path):
    a, b, c, d = build_warc_records(b"a", b"b", b"c", b"d")
    entry = {"filename": "a.warc.gz", "offset": 0, "length": len(a)}
    members = {
        "archive/a.warc.gz": (a, 0),
        "archive/b.warc.gz": (b + c, 0),
        "archive/": (b"", 0),
    }

    def write_package(**overrides: int) -> None:
        index = {"indexes/index.cdxj": (f"key 2024 {json.dumps(entry | overrides)}", 0)}
        (tmp_path / "partly.wacz").write_bytes(build_zip(members | index))

    write_package()
    (tmp_path / "bare.wacz").write_bytes(
        build_zip({"archive/d.warc": (gzip.decompress(d), 0)})
    )
    records = read_records(read_index(spark, str(tmp_path)))
    assert_rows_equal(records.select("payload"), [(b"a",), (b"b",), (b"c",), (b"d",)])
    write_package(offset=1)
    with pytest.raises(PythonException, match="points outside"):
        read_index(spark, str(tmp_path)).collect()


def test_deflated_warc_member_cannot_be_range_read(spark, tmp_path):
    with pytest.raises(PythonException, match="as a stored member"):
        read_index(
            spark, write_external_package(tmp_path, zipfile.ZIP_DEFLATED)
        ).collect()
