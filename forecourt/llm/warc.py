"""Serialisation and parsing of WARC 1.1 (ISO 28500) records, and their CDXJ index keys."""

import re
import uuid
import zlib
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import quote, unquote

from forecourt.llm.zip_directory import BadArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_HOST_AND_PATH_RE = re.compile(r"\w+://(?:www\.)?([^/?#]*)([^#]*)")


def target_uri(url: str | None) -> str:
    """Percent-encode the characters in a URL that are not allowed in a header."""
    return quote(url or _PLACEHOLDER_URL, _URL_PUNCTUATION)


def index_key(uri: str) -> str:
    """The sort key of an index line: ``com,example)/path`` for ``http://example.com/path``."""
    if not (parts := _HOST_AND_PATH_RE.match(uri.lower())):
        return uri.lower()
    return f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"


def build_record(page: Mapping, captured_at: datetime) -> bytes:
    """Serialise a page as one gzip member: a revisit if ``original_id`` is set, else a response."""
    is_revisit = page["original_id"] is not None
    payload = page["payload"]
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_head}Content-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if is_revisit else payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = quote(str(page["page_id"]))
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original_id"], page["digest"])
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return zlib.compress(
        f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 3, GZIP_WBITS
    )


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped WARC record, de-chunking and decompressing any HTTP body."""
    try:
        data = (
            zlib.decompress(data, GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
        )
    except zlib.error as error:
        raise BadArchiveError(f"a record cannot be decompressed: {error}") from error
    version, headers, rest = _parse_message(data)
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise BadArchiveError("a record is cut short, or is no WARC record")
    payload = rest[: int(length)]
    content_type = headers.get("content-type", "")
    status = None
    if content_type.startswith("application/http"):
        status_line, http_headers, body = _parse_message(payload)
        payload = _decode_http_body(body, http_headers)
        content_type = http_headers.get("content-type")
        status = (
            int(match[1])
            if (match := re.match(r"HTTP/\S+ (\d{3})", status_line))
            else None
        )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": (
            unquote(headers["warc-page-id"]) if "warc-page-id" in headers else None
        ),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "status": status,
        "content_type": content_type,
        "payload": payload,
    }


def _record_id(page_id: object, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    head, body, *_ = *_BLANK_LINE_RE.split(data, maxsplit=1), b""
    start_line, *header_lines = re.split(
        r"\r?\n(?![ \t])", head.decode(errors="replace")
    )
    fields = (line.partition(":") for line in header_lines)
    return (
        start_line,
        {name.lower(): " ".join(value.split()) for name, _, value in fields},
        body,
    )


def _decode_http_body(body: bytes, headers: Mapping[str, str]) -> bytes:
    """Decode the transfer and content encodings, unless the crawler has already done so."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    if headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
        try:
            return zlib.decompress(body, 32 + zlib.MAX_WBITS)
        except zlib.error:
            return body
    return body


def _decode_chunked_body(body: bytes) -> bytes:
    size_line_re = re.compile(rb"([0-9a-fA-F]+)(?:;[^\r\n]*)?\r\n")
    chunks = []
    offset = 0
    while match := size_line_re.match(body, offset):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[match.end() : match.end() + size])
        offset = min(match.end() + size + 2, len(body))
    return body
