"""Python data source that provides the `warc` format for `spark.read` and `DataFrame.write`."""

import gzip
import operator
import uuid
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from gaugeworks.llm.warc.messages import decode_body, split_http
from gaugeworks.llm.warc.ranges import open_range
from gaugeworks.llm.warc.records import (
    Record,
    encode_record,
    payload_digest,
    scan_records,
)
from gaugeworks.sources.files import resolve_filesystem

# Maps column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = (
    f"{' STRING, '.join(HEADER_COLUMNS)} STRING, content_length BIGINT, headers MAP<STRING, STRING>, file STRING, "
    "http_status INT, payload BINARY"
)

_BLOCK_COLUMNS = ("http_status", "payload", "body")
_DERIVED_COLUMNS = ("content_length", "headers", "file", *_BLOCK_COLUMNS)
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_BATCH_BYTES, _BATCH_RECORDS = 8 * 2**20, 4096
_FILE_BYTES = 128 * 2**20
_WHOLE_FILE_BYTES = 2 * 2**30
_HTTP_RESPONSE = "application/http; msgtype=response"


class WarcDataSource(ds.DataSource):
    """Data source for web archives under `path`, a URI with a scheme on any shared file system that Arrow supports.

    Reads return one `SCHEMA` row per record in each `.warc` and `.warc.gz` file. Extra string columns in the schema,
    such as `warc_ip_address`, are filled from the matching header. Filters on header columns and `content_length` are
    pushed down and applied before the block is read. `payload` holds the raw bytes sent by the server. An optional
    binary `body` column holds the dechunked, decompressed payload, or null if `decode_body` fails. Blocks are read only
    if the schema includes `payload`, `body` or `http_status`. `verify` checks SHA-1 payload digests. Corrupt files
    raise an error.

    Small files are packed into partitions of `partition_bytes`, subject to `min_partitions`. Files larger than
    `whole_file_bytes` are split into partition-sized byte ranges.

    Writes take the header columns, any extra `headers` and the `payload`, and append files of about `file_bytes`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten; use the mode 'append'.")
        return WarcWriter(self.options)


@dataclass(frozen=True)
class _FilePartition:
    """A file split covering the byte range `[start, stop)`."""

    path: str
    start: int
    stop: int
    is_whole: bool = False

    @property
    def size(self) -> int:
        """Size of the split in bytes."""
        return self.stop - self.start


class WarcReader(ds.DataSourceReader):
    """Packs file splits into input partitions and reads their records, parsing headers before blocks."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._options = options
        self._schema = to_arrow_schema(schema)
        self._filters: list[ds.Filter] = []
        self._needs_bodies = "body" in schema.names
        header_fields = [
            field for field in schema if field.name not in _DERIVED_COLUMNS
        ]
        if non_string_columns := [
            field.name for field in header_fields if field.dataType != StringType()
        ]:
            raise ValueError(
                f"Header columns must be strings: {', '.join(non_string_columns)}."
            )
        headers = {
            field.name: field.name.replace("_", "-") for field in header_fields
        } | HEADER_COLUMNS
        self._headers = {column: name.lower() for column, name in headers.items()}

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        columns = (*self._headers, "content_length")
        self._filters = [
            predicate for predicate in filters if _can_push_down(predicate, columns)
        ]
        return [
            predicate for predicate in filters if not _can_push_down(predicate, columns)
        ]

    def partitions(self) -> list[ds.InputPartition]:
        filesystem, base_path = resolve_filesystem(self._options["path"])
        path_info = filesystem.get_file_info(base_path)
        files = (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(
                arrow_fs.FileSelector(base_path, recursive=True)
            )
        )
        files = [
            file
            for file in files
            if file.is_file and file.path.endswith((".warc", ".warc.gz"))
        ]
        bytes_per_partition = sum(file.size for file in files) // int(
            self._options.get("min_partitions", 1)
        )
        target_bytes = max(
            1,
            min(
                int(self._options.get("partition_bytes", _FILE_BYTES)),
                bytes_per_partition,
            ),
        )
        splits = [split for file in files for split in self._parts(file, target_bytes)]
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split.path)):
            if group_bytes and group_bytes + split.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += len(row.get("payload") or b"") + len(
                row.get("body") or b""
            )
            if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _parts(self, file: arrow_fs.FileInfo, split_bytes: int) -> list[_FilePartition]:
        if file.size <= int(self._options.get("whole_file_bytes", _WHOLE_FILE_BYTES)):
            return [_FilePartition(file.path, 0, file.size, is_whole=True)]
        return [
            _FilePartition(file.path, start, min(start + split_bytes, file.size))
            for start in range(0, file.size, split_bytes)
        ]

    def _rows(self, split: _FilePartition) -> Iterator[dict[str, Any]]:
        filesystem, _ = resolve_filesystem(self._options["path"])
        needs_blocks = not set(_BLOCK_COLUMNS).isdisjoint(self._schema.names)
        try:
            with filesystem.open_input_file(split.path) as file:
                for record in scan_records(open_range(file, split.start, split.stop)):
                    row = {
                        column: record.headers.get(name)
                        for column, name in self._headers.items()
                    }
                    row |= {
                        "content_length": record.length,
                        "headers": record.headers,
                        "file": split.path,
                    }
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._filters
                    ):
                        yield row | self._content(record, row) if needs_blocks else row
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            hint = (
                ""
                if split.is_whole
                else ", or has an archive as a payload and needs a larger whole_file_bytes"
            )
            raise ValueError(f"{split.path} is damaged{hint}: {error}") from error

    def _content(self, record: Record, row: dict[str, Any]) -> dict[str, Any]:
        block = record.read_block()
        is_http = (row["content_type"] or "").startswith("application/http")
        status, head, payload = split_http(block) if is_http else (None, b"", block)
        if row["record_type"] == "revisit":
            return {"http_status": status}
        expected_digest = row["payload_digest"] or ""
        if (
            self._options.get("verify") == "true"
            and expected_digest.startswith("sha1:")
            and expected_digest != payload_digest(payload)
        ):
            raise ValueError(
                f"The payload of {row['record_id']} does not have its digest."
            )
        body = decode_body(head, payload) if self._needs_bodies else None
        return {"http_status": status, "payload": payload, "body": body}


@dataclass
class _StagedFiles(ds.WriterCommitMessage):
    """Commit message listing the final paths of the files staged by one task attempt."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes staging files and commits only those from each task's successful attempt."""

    def __init__(self, options: Mapping[str, str]):
        self._root = options["path"]
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self._compress = options.get("compression", "gzip") == "gzip"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, base_path = resolve_filesystem(self._root)
        filesystem.create_dir(base_path)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        paths = []
        for first_row in rows:
            file_id = uuid.uuid4()
            paths.append(f"{base_path}/{file_id}.warc{'.gz' * self._compress}")
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(
                    self._info_record(file_id, first_row["date"])
                )
                for row in chain([first_row], rows):
                    bytes_written += file.write(self._record(row))
                    if bytes_written >= self._file_bytes:
                        break
        return _StagedFiles(paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, base_path = resolve_filesystem(self._root)
        filesystem.create_dir(base_path)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{path}.open", path)

    def _info_record(self, file_id: uuid.UUID, date: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{file_id.urn}>",
            "WARC-Date": date,
        }
        fields = b"software: gaugeworks\r\nformat: WARC File Format 1.1\r\n"
        return encode_record(
            headers | {"Content-Type": "application/warc-fields"},
            fields,
            self._compress,
        )

    def _record(self, row: dict[str, Any]) -> bytes:
        """Encode a row as a WARC record.

        Responses and revisits get HTTP headers with the row's content type. Revisits store only the payload's digest.
        """
        block = row.get("payload") or b""
        headers = {
            name: row.get(column) for column, name in HEADER_COLUMNS.items()
        } | dict(row.get("headers") or ())
        headers["WARC-Payload-Digest"] = row.get("payload_digest") or payload_digest(
            block
        )
        if row["record_type"] in ("response", "revisit"):
            media_type = " ".join(
                (row.get("content_type") or "application/octet-stream").split()
            )
            head = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            headers["Content-Type"], block = _HTTP_RESPONSE, head + block * (
                row["record_type"] == "response"
            )
        return encode_record(headers, block, self._compress)


def _can_push_down(predicate: ds.Filter, columns: Collection[str]) -> bool:
    if isinstance(predicate, ds.Not):
        return _can_push_down(predicate.child, columns)
    is_supported = isinstance(predicate, (*_COMPARISONS, ds.IsNull, ds.IsNotNull))
    return is_supported and ".".join(predicate.attribute) in columns


def _evaluate_predicate(predicate: ds.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate the predicate against a row using SQL three-valued logic."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
