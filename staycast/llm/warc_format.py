"""Records and files in the WARC format of ISO 28500, as tasks write and read them."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

RESPONSE, REVISIT = "response", "revisit"
PLACEHOLDER_URL = "about:blank"

# What the standard prescribes: the version line, the end of a header or record, and the profile of a revisit.
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_SCAN_BYTES = 1 << 14
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

CORRUPT_RECORD_ERRORS = (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile)
"""What reading raises for bytes that are not a whole record."""


class WarcRecord(NamedTuple):
    """A record's fields. ``payload_digest`` is a SHA-1 in hex, and ``refers_to`` another record's id."""

    record_id: str | None = None
    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    date: str | None = None
    payload_digest: str | None = None
    refers_to: str | None = None
    payload: bytes | None = None


def new_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"


def encode_target_uri(url: str | None) -> str:
    """A URL as a header can hold it: white space, line breaks and all that is not ASCII are percent-encoded."""
    return quote(url, safe=_URL_SAFE_CHARS) if url else PLACEHOLDER_URL


def serialize_warcinfo(file_name: str, date: str) -> bytes:
    """The record that opens a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": new_record_id(),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _serialize_record(
        headers, b"software: staycast\r\nformat: WARC File Format 1.1\r\n"
    )


def serialize_page(
    record: WarcRecord, payload_bytes: int, original_url: str | None
) -> bytes:
    """A response, or a revisit of the response for ``original_url``, which holds only the HTTP header."""
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(record.payload_digest)),
        "Page-ID": record.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if record.record_type == REVISIT:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Truncated": "length",
        }
        headers |= {
            "WARC-Refers-To": record.refers_to,
            "WARC-Refers-To-Target-URI": original_url,
        }
        headers |= {"WARC-Refers-To-Date": record.date}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}"
    return _serialize_record(
        headers, http.encode() + _BLANK_LINE + (record.payload or b"")
    )


def unpack(stored: bytes) -> WarcRecord:
    """Parse one record, compressed or not. The payload of an HTTP message is its body as it was sent."""
    head, _, rest = (
        gzip.decompress(stored) if stored.startswith(_GZIP_MAGIC) else stored
    ).partition(_BLANK_LINE)
    headers = _parse_headers(head)
    length = int(headers["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = rest[:length].partition(_BLANK_LINE)[2] if is_http else rest[:length]
    is_revisit = headers["warc-type"] == REVISIT
    return WarcRecord(
        headers["warc-record-id"],
        headers["warc-type"],
        int(headers["page-id"]) if "page-id" in headers else None,
        headers.get("warc-target-uri", "").strip("<>") or None,
        headers.get("warc-date"),
        (
            _digest_to_hex(headers.get("warc-payload-digest", ""))
            if is_revisit
            else hashlib.sha1(payload).hexdigest()
        ),
        headers.get("warc-refers-to"),
        None if is_revisit else payload,
    )


def iter_raw_records(stream: BinaryIO) -> Iterator[bytes]:
    """Cut a buffered file into the bytes of its records: gzip members, or plain records by their stated length."""
    while opening := stream.peek(1):
        yield (
            _read_gzip_member(stream)
            if opening[0] == _GZIP_MAGIC[0]
            else _read_uncompressed_record(stream)
        )


def open_archive(path: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def create_archive(path: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(path)
    return file_system.open_output_stream(
        location, compression=None, buffer_size=1 << 20
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path as Hadoop qualifies it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}"
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Each record is a gzip member of its own, so that it can be read without the ones before it."""
    headers = {
        **headers,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def _parse_headers(head: bytes) -> dict[str, str]:
    version, *lines = head.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC record begins here")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _digest_to_hex(labelled: str) -> str | None:
    algorithm, _, value = labelled.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _read_gzip_member(stream: BinaryIO) -> bytes:
    inflater = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while not inflater.eof:
        parts.append(stream.read(_SCAN_BYTES))
        if not parts[-1]:
            raise EOFError("the file ends within a record")
        inflater.decompress(parts[-1])
    member = b"".join(parts)
    surplus = len(inflater.unused_data)
    stream.seek(-surplus, 1)
    return member[: len(member) - surplus]


def _read_uncompressed_record(stream: BinaryIO) -> bytes:
    head = stream.readline(_SCAN_BYTES)
    _parse_headers(head)
    while not head.endswith(_BLANK_LINE) and (line := stream.readline()):
        head += line
    return head + stream.read(
        int(_parse_headers(head)["content-length"]) + len(_BLANK_LINE)
    )
