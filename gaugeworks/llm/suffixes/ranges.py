"""Range-partition suffixes into buckets using sampled splitters.

Tasks pack suffixes into compressed *shuffle blocks*, one per non-empty range. With many buckets, partitioning runs in
multiple levels, first into coarse ranges and then within each range. This keeps blocks large and ensures that no task
needs more than `MAX_FAN_OUT` splitters.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, with_columns
from gaugeworks.llm.corpus import stage_to_storage
from gaugeworks.llm.suffixes.anchors import (
    RANGE_KEY,
    SuffixLayout,
    anchored_suffixes,
    pack,
    range_keys,
    unpack,
)
from gaugeworks.llm.tasks import sizes_to_offsets, batch_texts
from gaugeworks.operators.ordered import with_row_number
from gaugeworks.session import get_parallelism

MAX_FAN_OUT = 8192

# Sample this many consecutive windows per stride of text.
_SAMPLED_WINDOWS, _SAMPLE_STRIDE = 64, 2**16
_SUFFIXES_PER_BATCH = 2**18
_BUCKETS_PER_TASK = 4
_SHUFFLE_BLOCK_DDL = "bucket INT, size INT, text BINARY, fields BINARY"
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "size": pa.int32(),
        "text": pa.binary(),
        "fields": pa.binary(),
    }
)


def partition_suffixes(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int
) -> DataFrame:
    """Partition the suffixes of `texts` (`doc_id`, `variant`, `text`) by `bucket`. Read them with `unpack_bucket`."""
    splitters = _sample_splitters(texts, layout, bucket_suffixes)
    num_buckets = splitters.count() + 1
    num_levels = max(1, math.ceil(math.log(num_buckets, MAX_FAN_OUT)))
    fan_out = math.ceil(num_buckets ** (1 / num_levels))
    num_tasks = min(
        num_buckets,
        max(get_parallelism(texts.sparkSession), num_buckets // _BUCKETS_PER_TASK),
    )
    top_splitters = _sorted_keys(
        splitters.filter(f"bucket % {fan_out ** (num_levels - 1)} = 0").toArrow()["key"]
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(batches, layout):
            yield from _pack_shuffle_blocks(
                suffixes, top_splitters, 0, layout
            ).to_batches()

    def split_range(rows: pa.Table) -> pa.Table:
        return _pack_shuffle_blocks(
            *unpack_bucket(rows, layout), rows["bucket"][0].as_py() * fan_out, layout
        )

    blocks = texts.mapInArrow(partition_batches, _SHUFFLE_BLOCK_DDL)
    for span in (fan_out**level for level in range(num_levels - 1, 0, -1)):
        # Salt each range of `span` buckets into `span` groups. Materialize the blocks before salting, because a
        # retried task may pack them differently.
        salted = with_columns(
            stage_to_storage(blocks), share=f"int(pmod(xxhash64(fields), {span}))"
        )
        inner_splitters = splitters.filter(
            f"bucket % {span // fan_out} = 0 AND bucket % {span} > 0"
        )
        inner_splitters = inner_splitters.groupBy(
            *exprs(f"int(bucket div {span}) AS bucket")
        ).agg(*exprs("collect_list(key) AS splitters"))
        salted = salted.unionByName(
            with_columns(inner_splitters, share=f"explode(sequence(0, {span - 1}))"),
            True,
        )
        groups = salted.repartition(num_tasks, "bucket", "share").groupBy(
            "bucket", "share"
        )
        blocks = groups.applyInArrow(split_range, _SHUFFLE_BLOCK_DDL)
    boundaries = splitters.selectExpr(
        "explode(array(bucket - 1, bucket)) AS bucket", "array(key) AS splitters"
    )
    return blocks.unionByName(boundaries, True).repartitionById(num_tasks, "bucket")


def unpack_bucket(
    rows: pa.Table, layout: SuffixLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a group's shuffle blocks and return its suffixes and sorted splitters."""
    blocks = rows.filter(rows["size"].is_valid())
    offsets = sizes_to_offsets(blocks["size"].to_pylist())
    suffixes = np.zeros(offsets[-1], layout.dtype)
    for text, fields, start, stop in zip(
        blocks["text"], blocks["fields"], offsets, offsets[1:]
    ):
        unpack(text.as_buffer(), fields.as_buffer(), layout, suffixes[start:stop])
    return suffixes, _sorted_keys(pc.list_flatten(rows["splitters"]))


def _sample_splitters(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int
) -> DataFrame:
    """Return the lower-bound `key` of each `bucket` except the first, using a sample weighted by text length."""
    stride = max(_SAMPLED_WINDOWS, min(_SAMPLE_STRIDE, bucket_suffixes))
    snippets = (
        texts.selectExpr("text", f"pmod(xxhash64(doc_id), {stride}) AS phase", "doc_id")
        .filter("phase < length(text)")
        .selectExpr(
            "text",
            "doc_id",
            f"explode(sequence(phase, length(text), {stride})) AS start",
        )
        .selectExpr(
            "xxhash64(doc_id, start) AS doc_id",
            "0L AS variant",
            f"substr(text, start + 1, {layout.length + _SAMPLED_WINDOWS - 1}) AS text",
        )
    )

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(batches, layout):
            yield pa.record_batch(
                {"key": pa.array(range_keys(suffixes, layout).tolist(), pa.binary())}
            )

    sample = stage_to_storage(snippets.mapInArrow(extract_keys, "key BINARY"))
    step = max(
        1,
        min(
            bucket_suffixes * _SAMPLED_WINDOWS // stride,
            sample.count() // get_parallelism(texts.sparkSession),
        ),
    )
    splitters = with_row_number(sample, [], ["key"], "rank").filter(
        f"rank % {step} = 0"
    )
    return stage_to_storage(
        splitters.selectExpr(f"int(rank div {step}) AS bucket", "key")
    )


def _sorted_keys(keys: pa.ChunkedArray) -> np.ndarray:
    return np.sort(np.array(keys.to_pylist(), RANGE_KEY))


def _pack_shuffle_blocks(
    suffixes: np.ndarray, splitters: np.ndarray, first_bucket: int, layout: SuffixLayout
) -> pa.Table:
    bucket_ids = first_bucket + np.searchsorted(
        splitters, range_keys(suffixes, layout), "right"
    )
    order = np.argsort(bucket_ids, kind="stable")
    blocks = []
    for bucket, start, size in zip(
        *np.unique(bucket_ids[order], return_index=True, return_counts=True)
    ):
        text, fields = pack(suffixes.take(order[start : start + size]), layout)
        blocks.append({"bucket": bucket, "size": size, "text": text, "fields": fields})
    return pa.Table.from_pylist(blocks, _SHUFFLE_BLOCK_SCHEMA)


def _iter_suffix_batches(
    batches: Iterable[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[np.ndarray]:
    """Yield the anchored suffixes of a task's texts in arrays of about `_SUFFIXES_PER_BATCH` records."""

    def iter_numbered_blocks() -> Iterator[tuple[int, np.ndarray]]:
        count = 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            variants = batch["variant"].to_numpy()
            for texts in batch_texts(batch["text"]):
                for block in anchored_suffixes(texts, doc_ids, variants, layout):
                    yield count // _SUFFIXES_PER_BATCH, block
                    count += len(block)
                doc_ids = doc_ids[len(texts) :]
                variants = variants[len(texts) :]

    for _, blocks in groupby(iter_numbered_blocks(), key=lambda item: item[0]):
        yield np.frombuffer(b"".join(block for _, block in blocks), layout.dtype)
