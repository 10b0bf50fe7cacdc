"""Record recovery from corrupt web archives.

An archive is a sequence of gzip members, uncompressed records, or both. Data that fails validation
is quarantined: the reader scans from the next byte for a gzip header or a WARC version line, and
resumes at the first one that passes all checks. Every byte thus belongs to exactly one byte range.

The archive is streamed in blocks. The reader buffers one compressed member and one record (up to
the length declared in its header) at a time, regardless of the member's decompressed size.
"""

import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from leadloom.llm.warc_records import (
    BLANK_LINE,
    VERSION_LINE,
    TruncatedRecordError,
    CorruptRecordError,
    WarcRecord,
    parse_record,
)

GZIP_WBITS = zlib.MAX_WBITS | 16

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MEMBER_OR_RECORD_START_RE = re.compile(re.escape(_GZIP_MAGIC) + b"|" + VERSION_LINE)
_VERSION_LINE_RE = re.compile(VERSION_LINE)
_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_NO_START_ERROR = "no member or version line"

_INFLATE_BYTES = 1 << 13

# Larger members are not buffered during checksum verification; they are decompressed again.
_MAX_BUFFERED_CONTENT_BYTES = 4 << 20


class ArchiveSegment(NamedTuple):
    """The byte range ``[start, end)``, holding a valid ``record`` or a gap with its ``problem``.

    All segments within a gzip member share that member's byte range.
    """

    start: int
    end: int
    record: WarcRecord | None = None
    problem: str | None = None


def recover_records(archive: bytes | Iterable[bytes]) -> Iterator[ArchiveSegment]:
    """Yield the valid records and corrupt gaps of an archive, given as bytes or in blocks.

    In a corrupt member with multiple records, such as a file compressed as a whole, a record is
    recovered only if it has a valid block digest and is not the last to start in that member.
    """
    return _scan_segments(
        _StreamBuffer([archive] if isinstance(archive, bytes) else archive),
        _MEMBER_OR_RECORD_START_RE,
    )


class _StreamBuffer:
    """A read buffer over a stream of blocks. ``data`` holds the bytes read from ``offset`` on."""

    def __init__(self, blocks: Iterable[bytes]):
        self._blocks = filter(None, blocks)
        self.data = bytearray()
        self.offset = 0

    def fill(self, size: int) -> bool:
        """Buffer at least ``size`` bytes. Return False if the stream ends first."""
        while len(self.data) < size and (block := next(self._blocks, None)):
            self.data += block
        return len(self.data) >= size

    def fill_through(self, delimiter: bytes) -> None:
        scanned_bytes = 0
        while self.data.find(delimiter, max(scanned_bytes - len(delimiter), 0)) < 0:
            scanned_bytes = len(self.data)
            if not self.fill(scanned_bytes + 1):
                return

    def advance(self, size: int) -> None:
        del self.data[:size]
        self.offset += size

    def seek(self, pattern: re.Pattern) -> None:
        """Advance to the next match of ``pattern``, or to the end of the stream."""
        while not (match := pattern.search(self.data)):
            self.advance(max(len(self.data) - _START_MARKER_BYTES, 0))
            if not self.fill(len(self.data) + 1):
                break
        self.advance(match.start() if match else len(self.data))


class _GzipMember:
    """Reader for the gzip member at the start of a buffer. Sets ``problem`` if it is corrupt."""

    def __init__(self, buffer: _StreamBuffer):
        self._window = buffer
        self._smooth_bytes = sys.maxsize
        self._consumed = 0
        self.problem: str | None = None

    def read(self) -> tuple[Iterator[ArchiveSegment], int]:
        """Return the recoverable segments and the number of compressed bytes they span."""
        buffered_chunks, content_bytes = [], 0
        for chunk in self._inflate():
            content_bytes += len(chunk)
            if content_bytes <= _MAX_BUFFERED_CONTENT_BYTES:
                buffered_chunks.append(chunk)
        if self.problem:
            return self._rescue()
        content = (
            buffered_chunks
            if content_bytes <= _MAX_BUFFERED_CONTENT_BYTES
            else self._inflate()
        )
        return _scan_segments(_StreamBuffer(content), _VERSION_LINE_RE), self._consumed

    def _rescue(self) -> tuple[Iterator[ArchiveSegment], int]:
        def scan_content(limit: int = sys.maxsize) -> Iterator[ArchiveSegment]:
            return _scan_segments(
                _StreamBuffer(self._inflate(limit)), _VERSION_LINE_RE, need_digest=True
            )

        self._smooth_bytes = self._consumed
        record_ends = (
            a.end
            for a, b in pairwise(scan_content())
            if a.record and b.problem != _NO_START_ERROR
        )
        recoverable_bytes = max(record_ends, default=0)
        if not recoverable_bytes:
            raise CorruptRecordError(self.problem)
        size = max(self._consumed for _ in self._inflate(recoverable_bytes))
        return scan_content(recoverable_bytes), size

    def _inflate(self, limit: int = sys.maxsize) -> Iterator[bytes]:
        decompressor, self._consumed = zlib.decompressobj(GZIP_WBITS), 0
        while limit and not decompressor.eof:
            # A failed call discards its output, so read byte by byte near known corruption.
            end = self._consumed + (
                _INFLATE_BYTES if self._consumed < self._smooth_bytes else 1
            )
            self._window.fill(end)
            chunk = self._window.data[self._consumed : end]
            if not chunk:
                self.problem = "gzip member cut short"
                return
            try:
                decompressed = decompressor.decompress(chunk, limit)
            except zlib.error:
                self.problem = "corrupt gzip member"
                return
            self._consumed += len(chunk) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
            limit -= len(decompressed)
            yield decompressed


def _scan_segments(
    buffer: _StreamBuffer, start_pattern: re.Pattern, need_digest: bool = False
) -> Iterator[ArchiveSegment]:
    gap_start, problem = 0, None
    while buffer.fill(_START_MARKER_BYTES) or buffer.data:
        try:
            if not start_pattern.match(buffer.data):
                raise CorruptRecordError(_NO_START_ERROR)
            segments, size, trailing_problem = _read_next_segments(buffer, need_digest)
        except CorruptRecordError as error:
            problem = problem or str(error)
            buffer.advance(1)
            buffer.seek(start_pattern)
            continue
        start = buffer.offset
        if problem:
            yield ArchiveSegment(gap_start, start, problem=problem)
        yield from (
            ArchiveSegment(start, start + size, segment.record, segment.problem)
            for segment in segments
        )
        buffer.advance(size)
        gap_start = buffer.offset
        problem = trailing_problem
    if problem:
        yield ArchiveSegment(gap_start, buffer.offset, problem=problem)


def _read_next_segments(
    buffer: _StreamBuffer, need_digest: bool
) -> tuple[Iterable[ArchiveSegment], int, str | None]:
    """Read the next gzip member or record. Return its segments, its size and any gzip error."""
    if buffer.data.startswith(_GZIP_MAGIC):
        member = _GzipMember(buffer)
        return *member.read(), member.problem
    buffer.fill_through(BLANK_LINE)
    try:
        record, size = parse_record(buffer.data, need_digest)
    except TruncatedRecordError as error:
        buffer.fill(error.size)
        record, size = parse_record(buffer.data, need_digest)
    return [ArchiveSegment(0, size, record)], size, None
