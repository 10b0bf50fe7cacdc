"""Serialization and parsing of individual web archive records (WARC, ISO 28500)."""

import base64
import hashlib
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

VERSION_LINE = rb"WARC/1\.[01]\r\n"
BLANK_LINE = b"\r\n\r\n"

_HEADER_RE = re.compile(
    VERSION_LINE + rb"((?:[\w-]++:(?:[^\r\n]++|\r\n[ \t])*+\r\n)++)\r\n"
)
_REQUIRED_HEADERS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
_CONTENT_LENGTH_RE = re.compile(rb"(?im)^content-length: *(\d{1,18})\r?$")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class CorruptRecordError(Exception):
    """Raised when archive data fails validation. The message identifies the failed check."""


class TruncatedRecordError(CorruptRecordError):
    """Raised when the data is shorter than the record's declared ``size``."""

    def __init__(self, size: int):
        super().__init__("record cut short")
        self.size = size


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``, only the original's size and digest."""

    record_type: str
    record_id: str
    date: str
    url: str | None
    page_id: int | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def format_record(
    page: Mapping, original: Mapping | None, payload: bytes, date: str
) -> bytes:
    """Serialize a page as a response record, or as a revisit record if ``original`` is given.

    Both ``page`` and ``original`` must contain ``page_id`` and ``url``.
    """
    digest = _format_digest(payload)
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}"
    )
    block = http_header.encode() + BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _format_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(
    data: bytes | bytearray, need_digest: bool = False
) -> tuple[WarcRecord, int]:
    """Parse the record at the start of ``data`` and return it with its size in bytes.

    Raises :class:`CorruptRecordError` if the record is invalid, or if ``need_digest`` is set and
    the record has no verifiable block digest.
    """
    header = _HEADER_RE.match(data)
    if not header:
        raise CorruptRecordError("no valid header")
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    field_pairs = (line.split(":", 1) for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, value in field_pairs}
    length = _parse_bigint(fields.get("content-length"))
    if not _REQUIRED_HEADERS <= fields.keys() or length is None or length < 0:
        raise CorruptRecordError("mandatory field missing")
    end = header.end() + length
    if end + len(BLANK_LINE) > len(data):
        raise TruncatedRecordError(end + len(BLANK_LINE))
    if not data.startswith(BLANK_LINE, end):
        raise CorruptRecordError("wrong content length")
    block = bytes(data[header.end() : end])
    algorithm, expected_digest = _parse_digest(fields.get("warc-block-digest"))
    if need_digest and not algorithm:
        raise CorruptRecordError("no block digest")
    if algorithm and hashlib.new(algorithm, block).digest() != expected_digest:
        raise CorruptRecordError("wrong block digest")
    return _build_record(fields, block), end + len(BLANK_LINE)


def _build_record(fields: Mapping[str, str], block: bytes) -> WarcRecord:
    http_header, payload = b"", block
    # An uncompressed record's header has no checksum, so don't rely on its content type alone.
    is_http_response = fields["warc-type"] != "resource" and block.startswith(b"HTTP/")
    if is_http_response or fields.get("content-type", "").startswith(
        "application/http"
    ):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] == REVISIT:
        length_match = _CONTENT_LENGTH_RE.search(http_header)
        algorithm, digest = _parse_digest(fields.get("warc-payload-digest"))
        payload_fields = (
            length_match and int(length_match[1]),
            digest.hex() if algorithm == "sha1" else None,
            None,
        )
    else:
        payload_fields = (len(payload), hashlib.sha1(payload).hexdigest(), payload)
    return WarcRecord(
        fields["warc-type"],
        fields["warc-record-id"],
        fields["warc-date"],
        fields.get("warc-target-uri"),
        _parse_bigint(fields.get("page-id")),
        _parse_bigint(fields.get("refers-to-page-id")),
        *payload_fields,
    )


def _encode_target_uri(page: Mapping) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _make_record_id(page: Mapping, digest: str, date: str) -> str:
    """Derive a deterministic ID from the content, so that a retried task writes the same ID."""
    name = f"{page['page_id']} {_encode_target_uri(page)} {digest} {date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _parse_digest(field: str | None) -> tuple[str | None, bytes]:
    """Parse a base32 or hex digest into (algorithm, value). The algorithm is None if unknown."""
    algorithm, _, value = (field or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None, b""
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError("unreadable digest") from error


def _parse_bigint(field: str | None) -> int | None:
    """Parse a field as an integer, or return None if it is not a valid bigint."""
    if (
        field
        and re.fullmatch(r"-?[0-9]{1,19}", field)
        and -(2**63) <= int(field) < 2**63
    ):
        return int(field)
    return None
