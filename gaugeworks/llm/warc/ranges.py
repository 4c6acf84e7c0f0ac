"""Read one byte range of an archive that is too large for a single task.

Archives have no index, so both ends of a range are advanced to the next apparent record boundary. Payload bytes can
look like a boundary. In that case the preceding range ends mid-record and raises an error, so reading a file in
ranges either returns exactly its records or fails.
"""

import io
import re
import zlib
from typing import BinaryIO

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MEMBER_START = re.compile(_GZIP_MAGIC)
_RECORD_START = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)\d\.\d+\r\n")
# Chunk size for the boundary search, and the overlap on each side needed to validate matches near a chunk's edge.
_SEARCH_BYTES, _MARGIN_BYTES = 2**20, 2**12
_BUFFER_BYTES = 2**18


def open_range(file: pa.NativeFile, start: int, stop: int) -> BinaryIO:
    """Open a stream of the records starting in `[start, stop)`. With whole-file gzip, the first range gets them all."""
    range_start = start and _find_next_record(file, start, stop)
    range_end = (
        _find_next_record(file, stop, file.size())
        if range_start < stop
        else range_start
    )
    file.seek(range_start)
    return io.BufferedReader(_BoundedReader(file, range_end), _BUFFER_BYTES)


def _find_next_record(file: pa.NativeFile, start: int, stop: int) -> int:
    """Return the offset of the first apparent record boundary in `[start, stop)`, or `stop` if there is none."""
    is_compressed = start < stop and file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
    for chunk_start in range(start, stop, _SEARCH_BYTES):
        read_start = max(chunk_start - _MARGIN_BYTES, 0)
        data = file.read_at(_SEARCH_BYTES + 2 * _MARGIN_BYTES, read_start)
        for match in (_MEMBER_START if is_compressed else _RECORD_START).finditer(
            data, chunk_start - read_start
        ):
            if read_start + (offset := match.start()) >= min(
                chunk_start + _SEARCH_BYTES, stop
            ):
                break
            if not is_compressed or _is_gzipped_record(
                data[offset : offset + _MARGIN_BYTES]
            ):
                return read_start + offset
    return stop


def _is_gzipped_record(member: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(member, len(b"WARC/"))
            == b"WARC/"
        )
    except zlib.error:
        return False


class _BoundedReader(io.RawIOBase):
    """File wrapper that treats offset `end` as EOF."""

    def __init__(self, file: pa.NativeFile, end: int):
        self._file, self._end = file, end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read(min(len(buffer), self._end - self._file.tell()))
        buffer[: len(data)] = data
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._file.tell(),
            io.SEEK_END: self._end,
        }[whence]
        return self._file.seek(min(origin + offset, self._end))
