"""Read and write WARC 1.1 records for web pages and format their CDXJ index lines."""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b"

# Record ids encode the page id and payload digest, so a revisit can reference its response without
# a lookup.
PAGE_ID_PATTERN = r"^<urn:page:(-?\d+):"

_NO_URL = "urn:page:no-url"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A page to archive. If `original_id` is set, it is written as a revisit with no payload."""

    page_id: int | None
    url: str | None
    digest: str
    size: int
    original_id: int | None
    payload: bytes | None

    @property
    def target(self) -> str:
        """The URL, percent-encoded for safe use in a header line."""
        return quote(self.url, safe=punctuation) if self.url else _NO_URL


class Record(NamedTuple):
    """A parsed WARC record. The `declared_*` fields describe the full payload, even for revisits."""

    record_type: str | None
    record_id: str | None
    refers_to_record: str | None
    url: str | None
    captured_at: str | None
    declared_digest: str | None
    declared_bytes: int | None
    payload: bytes | None


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}:{digest}>"


def write_record(capture: Capture, captured_at: datetime) -> bytes:
    """Serialize a response or revisit record as a separate gzip member to allow random access."""
    is_revisit = capture.original_id is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture.size,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else capture.payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture.page_id, capture.digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(capture.original_id, capture.digest)
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        compresslevel=4,
        mtime=0,
    )


def parse_record(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record. For HTTP messages, the payload is the raw body."""
    data = gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    fields, body = _split_headers(data)
    length = fields.get("content-length", "")
    if (
        not data.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ValueError("The index points at something other than a whole WARC record")
    payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)
        length = http_headers.get("content-length", "")
    record_type = fields.get("warc-type")
    url = fields.get("warc-target-uri")
    return Record(
        record_type,
        fields.get("warc-record-id"),
        fields.get("warc-refers-to"),
        None if url == _NO_URL else url,
        fields.get("warc-date"),
        fields.get("warc-payload-digest"),
        int(length) if length.isdecimal() else None,
        None if record_type == "revisit" else payload,
    )


def _first_record_length(data: memoryview) -> int | None:
    """Return the byte length of the first record in `data`, or None if it is incomplete."""
    if data[: len(GZIP_MAGIC)] == GZIP_MAGIC:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        record = decompressor.decompress(data)
        if (_first_record_length(memoryview(record)) or len(record)) < len(record):
            raise ValueError(
                "Records that were gzipped together cannot be read by range"
            )
        return len(data) - len(decompressor.unused_data) if decompressor.eof else None
    if not (separator := re.search(_BLANK_LINE, data)):
        return None
    fields, _ = _split_headers(bytes(data[: separator.end()]))
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A WARC record does not state its length")
    length = separator.end() + int(fields["content-length"]) + len(_BLANK_LINE)
    return length if length <= len(data) else None


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Split a WARC file, streamed in chunks of any size, into the raw bytes of each record."""
    buffer, min_buffer_size = bytearray(), 0
    for chunk in chain(chunks, [b""]):
        buffer += chunk
        # Retry only after the buffer doubles, so parsing a long record stays linear in its length.
        if chunk and len(buffer) < min_buffer_size:
            continue
        remaining = memoryview(bytes(buffer))
        while length := _first_record_length(remaining):
            yield bytes(remaining[:length])
            remaining = remaining[length:]
        buffer = bytearray(remaining)
        min_buffer_size = 2 * len(remaining)
    if buffer:
        raise ValueError("The WARC file ends inside a record")


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, which reverses host labels so a site's pages sort together."""
    parts = re.fullmatch(r"https?://(?:www\.)?([^/?#]*)/?([^#]*).*", url.lower())
    return f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}" if parts else url


def format_index_line(
    capture: Capture, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line with the WARC filename and byte range of a capture's record."""
    entry = {
        "url": capture.target,
        "mime": "text/html" if capture.original_id is None else "warc/revisit",
        "status": "200",
        "digest": f"sha256:{capture.digest}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return (
        f"{_surt_key(capture.target)} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"
    )
