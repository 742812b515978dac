"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import gzip
import hashlib
import string
from base64 import b32encode
from dataclasses import dataclass
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4


class DamagedRecord(ValueError):
    """Raised when a record does not match its own header or its index entry."""


@dataclass(frozen=True)
class Capture:
    """The fields that identify a page record."""

    page_id: int | None
    url: str | None
    payload_digest: str

    @property
    def record_id(self) -> str:
        return _make_record_id(f"{self.page_id} {self.payload_digest} {self.url}")

    @property
    def target_uri(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def compute_payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case Base32, the format used by archives and indexes."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, warc_date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    warc_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": warc_date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        warc_headers, b"software: presslake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, warc_date: str, original: Capture | None
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit with only HTTP headers."""
    warc_headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": page.target_uri,
        "WARC-Payload-Digest": f"sha1:{page.payload_digest}",
        "WARC-Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _serialize_record(
        warc_headers,
        _serialize_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def parse_record(gzip_member: bytes) -> dict:
    """Parse a page record, verifying the payload size and digest if it is a response."""
    warc_headers, warc_body = _split_headers_and_body(gzip.decompress(gzip_member))
    http_headers, payload = _split_headers_and_body(
        warc_body[: int(warc_headers["Content-Length"])]
    )
    size = int(http_headers["Content-Length"])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == RESPONSE
    if is_response and (len(payload), compute_payload_digest(payload)) != (
        size,
        digest,
    ):
        raise DamagedRecord(
            f"the payload of {warc_headers['WARC-Record-ID']} has changed"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to,
        "payload": payload if is_response else None,
    }


def _make_record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _serialize_record(headers: dict, block: bytes) -> bytes:
    header_bytes = _serialize_headers(
        "WARC/1.1", headers | {"Content-Length": len(block)}
    )
    return gzip.compress(header_bytes + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0)


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
