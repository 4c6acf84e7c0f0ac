"""Helpers for processing text in Python workers with bounded memory."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from xxhash import xxh3_64_intdigest

# Bytes of text to convert to Python objects and working arrays per batch.
TEXT_BATCH_BYTES = 2**20


def to_utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string").cast("binary"), lit(b""))


def batch_texts(texts: pa.Array, size: int = TEXT_BATCH_BYTES) -> Iterator[list[bytes]]:
    """Yield the texts in order, in batches of about `size` bytes. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [0, *(np.flatnonzero(np.diff(end_offsets // size)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        if start < end:
            yield texts[start:end].to_pylist()
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    column: str = "text",
    size: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply `func` to batches of UTF-8 texts in an Arrow UDF and return the resulting column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, batch_texts(texts, size))

    # Marked nondeterministic only to stop the optimizer from duplicating the call in every filter and field access.
    return arrow_udf(process_batches, result_type).asNondeterministic()(to_utf8(column))


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(np.fromiter(sizes, np.int64))))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.where(
        np.diff(offsets) > 0, np.add.reduceat(np.append(values, 0), offsets[:-1]), 0
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list of values per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64).view(np.int64)


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """Return a getter that evaluates `build(*data)` once per Python worker and caches the result across tasks.

    `data` is broadcast, so it must be bounded in size and contain only built-in or NumPy types.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build


class BoundedCache(dict):
    """A cache of at most `capacity` entries. When full, it evicts the newest half, since frequent keys appear early."""

    def __init__(self, capacity: int):
        super().__init__()
        self.capacity = capacity

    def remember[T](self, key: Hashable, value: T) -> T:
        """Store the value and return it."""
        if len(self) >= self.capacity:
            while len(self) > self.capacity // 2:
                self.popitem()
        self[key] = value
        return value
