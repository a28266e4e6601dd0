"""Serialize and parse WARC 1.1 records."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_PATTERN = re.compile(r"<urn:page:(-?\d+):")
_MAX_HEADER_BYTES = 2**24
_CHUNK_BYTES = 2**20


class MalformedArchive(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


class Header(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record or, if ``refers_to`` is set, a revisit record containing only the HTTP header.

    Characters not allowed in a URI are percent-encoded, and a missing URL defaults to ``about:blank``.
    """
    digest = hashlib.sha256(payload).hexdigest()
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Refers-To": _format_record_id(refers_to, digest),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + RECORD_END


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record's header, skipping leading blank lines. Return None at the end of the stream."""
    line = b"\n"
    while line in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"Expected a record, found {line[:20]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(raw))
        if not line:
            raise MalformedArchive("A header does not end")
        raw += line
    fields = _fields(raw)
    if not fields.get("content-length", "").isdecimal():
        raise MalformedArchive("A record has no valid Content-Length")
    return Header(bytes(raw), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Read a record's content in bounded chunks. It is delimited only by Content-Length, so any bytes are allowed."""
    remaining = int(header.fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise MalformedArchive(f"A record lacks its last {remaining} bytes")
        remaining -= len(chunk)
        yield chunk


def record_to_row(header: Header, block: bytes) -> dict:
    """Convert a record to a row. A revisit record has no ``payload``; its size and digest come from its headers."""
    fields = header.fields
    http_header = b""
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        content_length = _fields(http_header).get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "page_id": _parse_page_id(fields.get("warc-record-id", "")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:16]}>"


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_ID_PATTERN.match(record_id)
    return int(match[1]) if match else None
