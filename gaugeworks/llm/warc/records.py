"""Encode and parse WARC records, uncompressed or with per-record gzip compression."""

import gzip
import io
import re
import struct
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

# Header prefix of a gzip member whose only extra field, "sl", stores its compressed and uncompressed sizes.
_SIZED_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_SIZES_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + struct.calcsize(_MEMBER_SIZES_FORMAT)
_GZIP_LEVEL = 3
_MAX_LINE_BYTES = 2**26


@dataclass(frozen=True)
class Record:
    """A WARC record whose content block is read on demand. Header names are lowercased."""

    headers: dict[str, str]
    stream: BinaryIO

    @property
    def length(self) -> int:
        """Size of the content block in bytes."""
        return int(self.headers["content-length"])

    def read_block(self) -> bytes:
        """Read the content block. Call at most once, before advancing to the next record."""
        block = self.stream.read(self.length)
        if len(block) < self.length:
            raise ValueError("The archive ends inside a record.")
        return block


def payload_digest(payload: bytes) -> str:
    """The value of a `WARC-Payload-Digest` header."""
    return "sha1:" + b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize one record, omitting null headers and percent-encoding control characters in the rest."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), field)
        for field in fields
    ]
    record = (
        "\r\n".join(
            ("WARC/1.1", *lines, f"Content-Length: {len(block)}", "", "")
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    if not compress:
        return record
    body = zlib.compress(record, _GZIP_LEVEL, -zlib.MAX_WBITS)
    body += struct.pack(_MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record))
    return (
        _SIZED_MEMBER_PREFIX
        + struct.pack(
            _MEMBER_SIZES_FORMAT, _MEMBER_HEADER_BYTES + len(body), len(record)
        )
        + body
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield each record in an archive with its headers parsed and its block unread.

    Blocks the caller does not read are skipped: by seeking in uncompressed files, without decompression in gzip members
    that declare their size, and by decompressing and discarding chunks in other gzip files.
    """
    while (header := file.read(_MEMBER_HEADER_BYTES)).startswith(
        _SIZED_MEMBER_PREFIX
    ) and len(header) == _MEMBER_HEADER_BYTES:
        member_size, _ = struct.unpack_from(
            _MEMBER_SIZES_FORMAT, header, len(_SIZED_MEMBER_PREFIX)
        )
        member = header + file.read(member_size - _MEMBER_HEADER_BYTES)
        if len(member) < member_size:
            raise ValueError("The archive ends inside a record.")
        stream = gzip.GzipFile(fileobj=io.BytesIO(member))
        record = Record(_read_headers(stream), stream)
        block_start = stream.tell()
        yield record
        if stream.tell() > block_start:
            # Read to the end of the member to trigger its CRC check.
            stream.read()
    start = file.seek(-len(header), io.SEEK_CUR)
    is_compressed = header.startswith(b"\x1f\x8b")
    end_of_file = None if is_compressed else file.seek(0, io.SEEK_END)
    file.seek(start)
    stream = gzip.GzipFile(fileobj=file, mode="rb") if is_compressed else file
    while warc_headers := _read_headers(stream):
        record = Record(warc_headers, stream)
        block_end = stream.tell() + record.length
        yield record
        if stream.seek(min(block_end, end_of_file or block_end)) < block_end:
            raise ValueError("The archive ends inside a record.")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers. Return an empty dict at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"A record starts with {line[:40]!r}.")
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length.")
    return headers
