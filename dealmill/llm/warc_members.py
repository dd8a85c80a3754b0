"""Locate records in a gzipped WARC file from any byte offset, so that byte ranges can be read in parallel.

Each record is a separate gzip member. The gzip magic bytes can also occur by chance, so a candidate is valid
only if it decompresses to a WARC header and a block of the declared length. Records of an archive nested
in a payload also pass that check, since deflate stores such data verbatim. However, a stored block holds
at most 65,535 bytes. A *boundary* is therefore a candidate that starts a contiguous run of members longer
than that limit, or one that reaches the end of the file. Every reader finds the same boundaries.

A file compressed as a whole is a single member with many records. They all belong to the range
in which the member starts, and are decompressed incrementally.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
# The zlib ``wbits`` value that selects the gzip container format.
GZIP_WBITS = 31
BLANK_LINE = b"\r\n\r\n"

_WARC_MAGIC = b"WARC/"
_MAX_STORED_BLOCK_BYTES = 65_535
_BUFFER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

_Record = tuple[dict[str, str], bytes]


@dataclass(frozen=True)
class ArchiveSegment:
    """The byte range from ``offset`` to ``end``: a record's gzip member, or corrupt data if ``headers`` is None."""

    offset: int
    end: int
    headers: dict[str, str] | None
    block: bytes = b""


@dataclass(frozen=True)
class _GzipMember:
    end: int
    records: Iterable[_Record]


class ArchiveReader:
    """Buffered reader for one WARC file. Memory use scales with the largest record, not the file or range size."""

    def __init__(self, file: pa.NativeFile, buffer_bytes: int = _BUFFER_BYTES) -> None:
        self._file = file
        self._size = file.size()
        self._buffer_bytes = max(buffer_bytes, _CHUNK_BYTES)
        self._buffer, self._buffer_start = b"", 0

    def stretches(self, start: int, end: int) -> Iterator[ArchiveSegment]:
        """Yield the records and corrupt segments that start in a byte range, even if they extend past its end.

        A corrupt segment extends to the next boundary. The few records just before it belong to the range
        containing the preceding boundary, so the segments are the same regardless of how the file is split.
        """
        offset = self._first_boundary(start, end) if start else 0
        stop = self._first_boundary(end, self._size) if offset < end else offset
        while offset < stop:
            member = self._member_at(offset)
            segment_end = (
                member.end if member else self._first_boundary(offset + 1, stop)
            )
            yield from _iter_segments(offset, segment_end, member)
            offset = segment_end

    def stretches_at(self, offset: int, end: int) -> Iterator[ArchiveSegment]:
        """Return the records of the member at exactly this byte range, or else a corrupt segment, without scanning."""
        member = self._member_at(offset) if 0 <= offset < self._size else None
        return _iter_segments(
            offset, end, member if member and member.end == end else None
        )

    def _first_boundary(self, start: int, end: int) -> int:
        """Return the offset of the first boundary in a range, or ``end`` if there is none."""
        while (candidate := self._find_magic(start, end)) < end:
            run_end = candidate
            required_end = min(candidate + _MAX_STORED_BLOCK_BYTES + 1, self._size)
            while run_end < required_end and (member := self._member_at(run_end)):
                run_end = member.end
            if run_end >= required_end:
                return candidate
            start = run_end + 1
        return end

    def _find_magic(self, start: int, end: int) -> int:
        overlap = len(GZIP_MAGIC) - 1
        for offset in range(start, end, _CHUNK_BYTES - overlap):
            if (match_index := self._piece(offset).find(GZIP_MAGIC)) >= 0:
                return min(offset + match_index, end)
        return end

    def _member_at(self, offset: int) -> _GzipMember | None:
        """Return the member if valid through its checksum, else None. One with many records is re-read lazily."""
        first_batch, record_count, end = [], 0, offset
        try:
            for records, end in self._inflated(offset):
                first_batch, record_count = first_batch or records, record_count + len(
                    records
                )
        except (ValueError, zlib.error):
            return None
        lazy_records = (
            record for records, _ in self._inflated(offset) for record in records
        )
        return _GzipMember(
            end, first_batch if record_count == len(first_batch) else lazy_records
        )

    def _inflated(self, offset: int) -> Iterator[tuple[list[_Record], int]]:
        """Decompress a member in chunks, yielding the completed records and the file offset after each chunk."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._piece(offset)
            content += decompressor.decompress(chunk)
            offset += len(chunk) - len(decompressor.unused_data)
            records = list(_consume_records(content))
            if not chunk or (decompressor.eof and content):
                raise ValueError("the member breaks off")
            yield records, offset

    def _piece(self, offset: int) -> bytes:
        chunk_end = min(offset + _CHUNK_BYTES, self._size)
        if offset < self._buffer_start or chunk_end > self._buffer_start + len(
            self._buffer
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(self._buffer_bytes, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : chunk_end - self._buffer_start
        ]


def _iter_segments(
    offset: int, end: int, member: _GzipMember | None
) -> Iterator[ArchiveSegment]:
    records = member.records if member else [(None, b"")]
    return (ArchiveSegment(offset, end, headers, block) for headers, block in records)


def _consume_records(content: bytearray) -> Iterator[_Record]:
    """Yield and remove complete records from the start of ``content``. Raise ``ValueError`` on malformed data."""
    while _WARC_MAGIC.startswith(content[: len(_WARC_MAGIC)]):
        if (header_end := content.find(BLANK_LINE)) < 0:
            return
        headers = _parse_headers(content[:header_end])
        if (
            "warc-type" not in headers
            or not headers.get("content-length", "").isdecimal()
        ):
            break
        start = header_end + len(BLANK_LINE)
        end = start + int(headers["content-length"])
        if len(content) < end + len(BLANK_LINE):
            return
        if not content.startswith(BLANK_LINE, end):
            break
        yield headers, bytes(memoryview(content)[start:end])
        del content[: end + len(BLANK_LINE)]
    raise ValueError("this is no WARC record")


def _parse_headers(header_bytes: bytearray) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name. Values of repeated headers are joined with commas."""
    headers: dict[str, str] = {}
    for line in _HEADER_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
