"""HTTP requests for a DataFrame of URLs."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeworks.session import get_parallelism
from gaugeworks.sources.files import (
    safe_join,
    resolve_filesystem,
    write_file_atomically,
    write_files,
)
from gaugeworks.sources.folders import Folder
from gaugeworks.workspace import materialize

# A status code and a body, either buffered or streamed in chunks. Both are None if there was no response.
Response = tuple[int | None, bytes | Iterable[bytes] | None]

_CHUNK_BYTES = 2**20
_NETWORK_ERRORS = (OSError, ValueError, http.client.HTTPException)


class IncompleteResponseError(Exception):
    """The connection failed while reading the response body."""


class Service(Protocol):
    """Interface for executing GET requests."""

    def get(self, requests: DataFrame) -> DataFrame:
        """Request each row's `url` once and add `http_status` and binary `content`, null if there is no response.

        Requests are sent each time the result is evaluated, so materialize it before reuse.
        """

    def download(self, requests: DataFrame, root: str) -> DataFrame:
        """Eagerly request each row's `url`, write 2xx bodies to `path` under `root` and return the successful rows."""


def http_stream(url: str, timeout_seconds: float) -> Response:
    """Send a GET request and stream the body. Return `(None, None)` for a connection failure or non-HTTP URL."""

    def iter_chunks() -> Iterator[bytes]:
        try:
            with response:
                yield from iter(lambda: response.read(_CHUNK_BYTES), b"")
                # Only a read without a size raises on a truncated body.
                yield response.read()
        except _NETWORK_ERRORS as error:
            raise IncompleteResponseError(url) from error

    try:
        if urlsplit(url).scheme not in ("http", "https"):
            return None, None
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as error_response:
        response = error_response
    except _NETWORK_ERRORS:
        return None, None
    return response.status, iter_chunks()


def http_get(
    url: str,
    timeout_seconds: float,
    transport: Callable[[str, float], Response] = http_stream,
) -> Response:
    """Send a GET request and read the full body. Return `(None, None)` on a timeout or connection failure."""
    status, body = transport(url, timeout_seconds)
    try:
        return status, None if body is None else b"".join(_as_chunks(body))
    except IncompleteResponseError:
        return None, None


@dataclass(frozen=True)
class HttpService:
    """Live HTTP client. Each task runs up to `connections` concurrent requests, and downloads stream to storage."""

    timeout_seconds: float = 5.0
    connections: int = 16
    transport: Callable[[str, float], Response] = http_stream

    def get(self, requests: DataFrame) -> DataFrame:
        transport = self.transport
        timeout = self.timeout_seconds
        return _execute_requests(
            requests,
            lambda row: http_get(row["url"], timeout, transport),
            self.connections,
        )

    def download(self, requests: DataFrame, root: str) -> DataFrame:
        transport = self.transport
        timeout = self.timeout_seconds
        uri = Folder(requests.sparkSession, root).uri

        def download_file(row: dict) -> Response:
            status, body = transport(row["url"], timeout)
            if body is not None and 200 <= status < 300:
                filesystem, base_path = resolve_filesystem(uri)
                with suppress(IncompleteResponseError):
                    write_file_atomically(
                        filesystem, safe_join(base_path, row["path"]), _as_chunks(body)
                    )
                    return status, None
            return None, None

        responses = materialize(
            _execute_requests(requests, download_file, self.connections)
        )
        return responses.filter("http_status IS NOT NULL").select(requests.columns)


@dataclass(frozen=True)
class RecordedService:
    """A service that replays recorded responses instead of using the network.

    `answers` has `http_status`, `content` and one row for each value of `call_id`, the key columns
    that identify a request.
    """

    answers: DataFrame
    call_id: Sequence[str]

    def get(self, requests: DataFrame) -> DataFrame:
        return requests.join(
            self.answers.select(*self.call_id, "http_status", "content"),
            list(self.call_id),
            "left",
        )

    def download(self, requests: DataFrame, root: str) -> DataFrame:
        responses = materialize(
            self.get(requests).filter(
                "http_status BETWEEN 200 AND 299 AND content IS NOT NULL"
            )
        )
        write_files(responses, root)
        return responses.select(requests.columns)


def _execute_requests(
    requests: DataFrame, send_request: Callable[[dict], Response], connections: int
) -> DataFrame:
    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(max_chunksize=4 * connections):
                    statuses, contents = zip(*pool.map(send_request, chunk.to_pylist()))
                    with_status = chunk.append_column(
                        "http_status", pa.array(statuses, pa.int32())
                    )
                    yield with_status.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    schema = requests.selectExpr(
        "*", "int(NULL) AS http_status", "binary(NULL) AS content"
    ).schema
    return requests.repartition(get_parallelism(requests.sparkSession)).mapInArrow(
        fetch_batches, schema
    )


def _as_chunks(body: bytes | Iterable[bytes]) -> Iterable[bytes]:
    return [body] if isinstance(body, bytes) else body
