"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


@dataclass(frozen=True)
class Record:
    """A captured page. Revisit records have no `payload` and store the original payload's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(record: Record, date: str, level: int) -> bytes:
    """Serialize a record as a gzip member. Extension fields store page IDs and URLs that are not header-safe."""
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), record.url or "about:blank"
    )
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": json.dumps(record.page_id),
    }
    if target_uri != record.url:
        headers["Page-URL"] = json.dumps(record.url)
    if record.record_type == REVISIT:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        headers["WARC-Truncated"] = "length"
        headers["Refers-To-Page-ID"] = json.dumps(record.refers_to)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    return _build_gzip_member(
        headers,
        _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b""),
        level,
    )


def pack_warcinfo(file_name: str, date: str, level: int) -> bytes:
    """Serialize the `warcinfo` record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: ranklake\r\nformat: WARC File Format 1.1\r\n", level
    )


def unpack_record(member: bytes) -> Record:
    """Parse a gzip member written by `pack_record`. Raise `ValueError` if the member, block or payload is corrupt."""
    try:
        headers, body = _parse_message(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError("the byte range is not a whole gzip member") from error
    content_length = int(headers["Content-Length"])
    if body[content_length:] != _BLANK_LINE:
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not have its stated length"
        )
    http_headers, payload = _parse_message(body[:content_length])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not match its digest"
        )
    return Record(
        page_id=json.loads(headers["Page-ID"]),
        url=(
            json.loads(headers["Page-URL"])
            if "Page-URL" in headers
            else headers["WARC-Target-URI"]
        ),
        record_type=headers["WARC-Type"],
        payload_bytes=(
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        payload_digest=digest,
        refers_to=json.loads(headers.get("Refers-To-Page-ID", "null")),
        payload=payload if is_response else None,
    )


def _record_id(*parts: object) -> str:
    """Derive a deterministic ID from content, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, json.dumps(parts)).urn}>"


def _build_gzip_member(headers: dict, block: bytes, level: int) -> bytes:
    return zlib.compress(
        _format_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def _format_headers(start_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )
