"""Serialize and parse WARC 1.1 records, and scan files for record offsets."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

from tripstar.llm.zip_directory import ArchiveError, read_range

RESPONSE, REVISIT = "response", "revisit"
# Placeholder for pages without a URL, since the WARC format requires a target URI.
NO_URL = "urn:x-page:unknown"
GZIP_MAGIC = b"\x1f\x8b"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
# Maximum supported size of a record's WARC header.
_MAX_HEADER_BYTES = 1 << 16
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)(?:;[^\r\n]*)?\r\n")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


def target_uri(url: str | None) -> str:
    """Percent-encode URL characters that would break a header or index line. Return ``NO_URL`` for a missing URL."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url) if url else NO_URL


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with no payload if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['refers_to']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is skipped."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _get_uri_field(headers: Mapping[str, str], name: str) -> str | None:
    return headers[name].strip("<>") if headers.get(name, NO_URL) != NO_URL else None


def _has_http_content(headers: Mapping[str, str]) -> bool:
    return headers.get("content-type", "").startswith("application/http")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding, or return the body unchanged if it isn't validly chunked.

    Some crawlers store the decoded body but leave the ``Transfer-Encoding`` header in place.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        chunks.append(
            body[size_match.end() : size_match.end() + int(size_match[1], 16)]
        )
        if not chunks[-1]:
            return b"".join(chunks)
        offset = size_match.end() + len(chunks[-1]) + 2
    return body


def parse_record(data: bytes) -> dict:
    """Parse a single, optionally gzipped, WARC record into its main header fields and payload."""
    try:
        record = gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    except (OSError, EOFError, zlib.error) as error:
        raise ArchiveError(f"a record can't be decompressed: {error}") from error
    headers, body = _split_headers(record)
    content_length = headers.get("content-length", "")
    if (
        not record.startswith(b"WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(body)
    ):
        raise ArchiveError("these bytes are no complete WARC record")
    payload = body[: int(content_length)]
    if _has_http_content(headers):
        http_headers, payload = _split_headers(payload)
        if http_headers.get("transfer-encoding", "").lower() == "chunked":
            payload = _decode_chunked_body(payload)
    return {
        "record_id": _get_uri_field(headers, "warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": _get_uri_field(headers, "warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_record": _get_uri_field(headers, "warc-refers-to"),
        "payload": payload,
    }


def _scan_gzip_stream(
    file: pa.NativeFile, start: int, end: int
) -> tuple[bytes, int, int]:
    """Return the leading decompressed bytes, decompressed size and compressed size of the gzip stream at ``start``."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    head = b""
    size = 0
    offset = start
    while not decompressor.eof:
        if offset == end:
            raise ArchiveError(f"the record at byte {start} is cut short")
        chunk = read_range(file, offset, min(_MAX_HEADER_BYTES // 8, end - offset))
        content = decompressor.decompress(chunk)
        head = head + content[: _MAX_HEADER_BYTES - len(head)]
        size = size + len(content)
        offset = offset + len(chunk)
    return head, size, offset - start - len(decompressor.unused_data)


def scan_records(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Stream the byte range ``[start, end)`` and yield each record's ``url``, ``mime``, ``offset`` and ``length``."""
    while start < end:
        head = read_range(file, start, min(_MAX_HEADER_BYTES, end - start))
        available_bytes = end - start
        length = None
        if head.startswith(GZIP_MAGIC):
            head, available_bytes, length = _scan_gzip_stream(file, start, end)
        headers, block = _split_headers(head)
        block_size = headers.get("content-length", "")
        if (
            not head.startswith(b"WARC/")
            or _BLANK_LINE not in head
            or not block_size.isdecimal()
        ):
            raise ArchiveError(f"no WARC record starts at byte {start}")
        record_size = len(head) - len(block) + int(block_size) + len(_BLANK_LINE)
        if record_size > available_bytes:
            raise ArchiveError(f"the record at byte {start} is cut short")
        if length and record_size < available_bytes:
            raise ArchiveError(
                f"the records from byte {start} on are gzipped together, so none can be read alone"
            )
        content_headers = (
            _split_headers(block[: int(block_size)])[0]
            if _has_http_content(headers)
            else headers
        )
        mime = (
            "warc/revisit"
            if headers.get("warc-type") == REVISIT
            else content_headers.get("content-type", "").split(";")[0]
        )
        length = length or record_size
        yield {
            "url": _get_uri_field(headers, "warc-target-uri"),
            "mime": mime.strip() or None,
            "offset": start,
            "length": length,
        }
        start += length
