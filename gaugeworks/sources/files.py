"""Write, list and read individual files on the executors.

Spark's file sinks generate their own file names. Its file sources skip empty files and names that start
with an underscore, and interpret brackets as glob patterns. These functions address files by their exact
path, relative to a `root` on any shared file system that Arrow supports.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeworks.session import get_parallelism
from gaugeworks.sources.folders import Folder
from gaugeworks.workspace import materialize

# A task flushes buffered file contents to Spark once they reach this many bytes.
BYTES_PER_BATCH = 32 * 2**20
# Maximum number of concurrent storage calls per task.
MAX_CONCURRENT_CALLS = 8

_LEVELS_PER_PASS = 3
_ENTRIES_PER_BATCH = 10_000


def subfolder_sql(file_id: str) -> str:
    """Build a SQL expression for a two-level directory path, with 1,000 files per directory to keep listings small."""
    return f"concat({file_id} div 1000000, '/', abs({file_id} div 1000 % 1000))"


def write_files(files: DataFrame, root: str, replace: bool = True) -> int:
    """Write each row's binary `content` to its `path` and return the row count.

    Missing directories are created. Existing files are overwritten if `replace` is true and skipped otherwise.
    Each file is written atomically, so task retries are safe. Paths must be unique.
    """
    root_dir = Folder(files.sparkSession, root)
    skip_existing = not replace and root_dir.exists()
    root_dir.create()
    uri = root_dir.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(uri)

        def write_file(path: str, content: pa.BinaryScalar) -> None:
            if not (skip_existing and filesystem.get_file_info(path).is_file):
                write_file_atomically(filesystem, path, [content.as_buffer()])

        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            for batch in batches:
                paths = [safe_join(base, path) for path in batch["path"].to_pylist()]
                yield pa.record_batch(
                    {
                        "files": [
                            len(list(pool.map(write_file, paths, batch["content"])))
                        ]
                    }
                )

    file_counts = files.select("path", "content").mapInArrow(
        write_partition, "files BIGINT"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def write_concatenated_files(
    chunks: DataFrame, root: str, head: str, separator: str, tail: str, by: str = "path"
) -> DataFrame:
    """Concatenate the `piece` strings for each `path`, ordered by `place`, and write each file atomically.

    Content is streamed from Spark's sort, so a file is never held in memory. A null `piece` only ensures that its
    file is created. Returns the `path` of each file written.

    `by` names the partitioning column, which must map one-to-one to `path`. If the input is already partitioned by
    that column and sorted by it and `place`, Spark skips the shuffle and the sort.
    """
    root_dir = Folder(chunks.sparkSession, root)
    root_dir.create()
    uri = root_dir.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(uri)
        rows = chain.from_iterable(
            zip(batch["path"].to_pylist(), batch["piece"].to_pylist())
            for batch in batches
        )
        for path, group in groupby(rows, itemgetter(0)):
            non_null_chunks = (chunk for _, chunk in group if chunk is not None)
            body = (
                separator * (index > 0) + chunk
                for index, chunk in enumerate(non_null_chunks)
            )
            write_file_atomically(
                filesystem,
                safe_join(base, path),
                map(str.encode, chain([head], body, [tail])),
            )
            yield pa.record_batch({"path": [path]})

    sorted_chunks = (
        chunks.repartition(by).sortWithinPartitions(by, "place").select("path", "piece")
    )
    return materialize(sorted_chunks.mapInArrow(write_partition, "path STRING"))


def read_files(manifest: DataFrame, root: str) -> DataFrame:
    """Read the file at each row's `path` into a binary `content` column, which is null for missing files."""
    spark = manifest.sparkSession
    uri = Folder(spark, root).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(uri)

        def fetch(path: str | None) -> bytes | None:
            return (
                None if path is None else _read_file(filesystem, safe_join(base, path))
            )

        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            for batch in batches:
                contents, buffered_bytes = [], 0
                groups = (
                    pool.map(fetch, paths)
                    for paths in batched(
                        batch["path"].to_pylist(), MAX_CONCURRENT_CALLS
                    )
                )
                for rows_read, content in enumerate(
                    chain.from_iterable(groups), start=1
                ):
                    contents.append(content)
                    buffered_bytes += len(content or b"")
                    if buffered_bytes >= BYTES_PER_BATCH or rows_read == batch.num_rows:
                        rows = batch[rows_read - len(contents) : rows_read]
                        yield rows.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

    schema = manifest.selectExpr("*", "binary(NULL) AS content").schema
    # Repartition because the manifest is much smaller than the files it lists, so Spark would plan too few tasks.
    return manifest.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, schema
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under `root` with their `path`, `size` and `modified` time in nanoseconds.

    Dotfiles, such as temporary files, are skipped. The tree is traversed breadth-first, with each level's
    directories distributed across all tasks.
    """
    uri = Folder(spark, root).uri

    def expand_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(uri)
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            entries = (
                (posixpath.join(dir_path, name), size, modified)
                for dir_path in batch.filter(batch["size"].is_null())[
                    "path"
                ].to_pylist()
                for name, size, modified in _iter_entries(
                    filesystem, safe_join(base, dir_path)
                )
            )
            for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(zip(*entry_batch)), batch.schema)

    dirs = spark.sql(
        "SELECT '' AS path, bigint(NULL) AS size, bigint(NULL) AS modified"
    )
    files = dirs.limit(0)
    while True:
        entries, observation = dirs.mapInArrow(expand_dirs, dirs.schema), Observation()
        for _ in range(_LEVELS_PER_PASS - 1):
            entries = entries.repartition(get_parallelism(spark), "path").mapInArrow(
                expand_dirs, dirs.schema
            )
        entries = materialize(
            entries.observe(observation, expr("count_if(size IS NULL) AS folders"))
        )
        files = files.union(entries.filter("size IS NOT NULL"))
        dirs = entries.filter("size IS NULL")
        if not observation.get["folders"]:
            return files
        dirs = dirs.repartition(get_parallelism(spark), "path")


def _iter_entries(
    filesystem: arrow_fs.FileSystem, dir_path: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield the name, size (None for directories) and modification time of each direct child, skipping dotfiles.

    Local directories use `os.scandir` because Arrow cannot list entries lazily.
    """
    if isinstance(filesystem, arrow_fs.LocalFileSystem):
        with os.scandir(dir_path) as entries:
            for entry in (entry for entry in entries if not entry.name.startswith(".")):
                yield entry.name, (
                    None if entry.is_dir() else entry.stat().st_size
                ), entry.stat().st_mtime_ns
    else:
        for info in filesystem.get_file_info(arrow_fs.FileSelector(dir_path)):
            if not info.base_name.startswith("."):
                yield info.base_name, info.size if info.is_file else None, info.mtime_ns


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it. Runs on executors."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri).groups("")
    filesystem, fs_root = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, fs_root.rstrip("/") + path


def write_file_atomically(
    filesystem: arrow_fs.FileSystem, path: str, chunks: Iterable[bytes | pa.Buffer]
) -> None:
    """Write to a hidden temporary file, then move it to `path`. Runs on executors."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    try:
        stream = filesystem.open_output_stream(temp_path, buffer_size=2**16)
    except FileNotFoundError:
        filesystem.create_dir(parent_dir)
        stream = filesystem.open_output_stream(temp_path, buffer_size=2**16)
    with stream:
        stream.writelines(chunks)
    filesystem.move(temp_path, path)


def _read_file(filesystem: arrow_fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as stream:
            return stream.read()
    except OSError:
        if filesystem.get_file_info(path).is_file:
            raise
        return None


def safe_join(base: str, path: str) -> str:
    """Join `path` to `base`, rejecting `..` segments to prevent path traversal."""
    if ".." in path.split("/"):
        raise ValueError(f"The path {path!r} leaves its folder.")
    return posixpath.normpath(f"{base}/{path}")
