"""Decode the HTTP response held in a WARC response record.

A response block is a status line, header lines, a blank line (CRLF CRLF) and
the body.  The body is de-chunked when ``Transfer-Encoding`` says chunked and
then gunzipped when ``Content-Encoding`` says gzip.  These helpers run inside
Arrow-batched UDFs, one call per record.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple


class HttpParts(NamedTuple):
    http_status: int | None
    content_type: str | None
    declared_charset: str | None
    body: bytes | None
    error: str | None


def _parse_headers(head: bytes) -> tuple[int | None, dict[str, str]]:
    lines = head.split(b"\r\n")
    status = None
    parts = lines[0].split(None, 2)
    if len(parts) >= 2 and parts[1].isdigit():
        status = int(parts[1])
    headers: dict[str, str] = {}
    for raw in lines[1:]:
        if b":" not in raw:
            continue
        name, _, value = raw.partition(b":")
        key = name.strip().decode("latin-1").lower()
        if key not in headers:
            headers[key] = value.strip().decode("latin-1")
    return status, headers


def _charset(content_type: str | None) -> str | None:
    if content_type is None:
        return None
    for param in content_type.split(";")[1:]:
        key, sep, value = param.partition("=")
        if sep and key.strip().lower() == "charset":
            value = value.strip().strip("\"'").strip()
            return value.lower() or None
    return None


def dechunk(data: bytes) -> bytes:
    """Concatenate the chunk data of a chunked body; raise ValueError if malformed."""
    out = bytearray()
    pos = 0
    while True:
        end = data.find(b"\r\n", pos)
        if end < 0:
            raise ValueError("chunk size line not terminated")
        size_text = data[pos:end].split(b";", 1)[0].strip()
        size = int(size_text, 16)
        if size < 0:
            raise ValueError("negative chunk size")
        pos = end + 2
        if size == 0:
            return bytes(out)
        if pos + size > len(data):
            raise ValueError("chunk cut short")
        out += data[pos:pos + size]
        pos += size
        if data[pos:pos + 2] != b"\r\n":
            raise ValueError("chunk not followed by CRLF")
        pos += 2


def gunzip(data: bytes) -> bytes:
    """Decompress every gzip member; raise on a damaged or cut-short stream."""
    out = bytearray()
    while data:
        inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        out += inflater.decompress(data)
        if not inflater.eof:
            raise ValueError("gzip stream cut short")
        data = inflater.unused_data
        if data and not data.startswith(b"\x1f\x8b"):
            break
    return bytes(out)


def decode_http(payload: bytes | None) -> HttpParts:
    """Split a response block into status, content type, charset and decoded body."""
    if payload is None:
        return HttpParts(None, None, None, None, "no_payload")
    head, sep, body = payload.partition(b"\r\n\r\n")
    status, headers = _parse_headers(head)
    content_type = headers.get("content-type")
    charset = _charset(content_type)
    if not sep:
        return HttpParts(status, content_type, charset, None, "no_header_end")
    if "chunked" in headers.get("transfer-encoding", "").lower():
        try:
            body = dechunk(body)
        except (ValueError, IndexError) as exc:
            return HttpParts(status, content_type, charset, None, f"bad_chunking: {exc}")
    encoding = headers.get("content-encoding", "").strip().lower()
    if encoding in ("gzip", "x-gzip"):
        try:
            body = gunzip(body)
        except (ValueError, zlib.error) as exc:
            return HttpParts(status, content_type, charset, None, f"bad_gzip: {exc}")
    return HttpParts(status, content_type, charset, body, None)
