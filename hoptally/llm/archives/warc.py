"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Mapping
from hashlib import sha1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


class CorruptArchive(ValueError):
    """Raised when an archive is malformed or does not match its index or digests."""


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def format_record(
    headers: Mapping[str, object], payload_size: int, payload: bytes
) -> bytes:
    """Serialize a WARC record for an HTTP response with `payload_size` bytes of HTML. Revisits have no payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_size}\r\n\r\n"
    block_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(payload),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return b"".join(
        [f"WARC/1.1\r\n{header_lines}\r\n{http_headers}".encode(), payload, _BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers, keyed by lowercase name, and its raw payload without HTTP headers."""
    if not record.startswith(b"WARC/"):
        raise CorruptArchive("no WARC record begins here")
    headers, body = _split_headers(record)
    length = headers.get("content-length", "")
    if not length.isdecimal() or int(length) > len(body):
        raise CorruptArchive("the record is shorter than its Content-Length")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, _split_headers(block)[1] if is_http else block


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body
