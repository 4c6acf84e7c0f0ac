"""Sort suffix buckets, resolve matches across bucket boundaries and remove duplicate substrings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list

from gaugeworks.llm.corpus import (
    own,
    stash_input_columns,
    stage_to_storage,
    restore_input_columns,
)
from gaugeworks.llm.suffixes.anchors import PREFIX_BYTES, SuffixLayout
from gaugeworks.llm.suffixes.buckets import MATCH_SCHEMA, find_bucket_matches
from gaugeworks.llm.suffixes.ranges import partition_suffixes, unpack_bucket
from gaugeworks.llm.tasks import batch_texts, to_utf8
from gaugeworks.operators.joins import salted_join
from gaugeworks.workspace import short_lived_results


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 250_000
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Adds `kept`, the remaining UTF-8 bytes (a removal may split a character), and `removed`, the maximal removed spans
    as `start` and `stop` byte offsets. Matching is byte-exact, uses the original texts and never crosses a document
    boundary. Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. A null text is treated as empty. All rows and columns are preserved, except that existing `kept` and
    `removed` columns are overwritten. Empty input gives empty output.

    Each task sorts about `bucket_suffixes` suffixes at a time, using roughly 400 bytes per suffix. Splitters can divide
    runs of equal suffixes, so this bound holds however often a passage occurs.
    """
    if not PREFIX_BYTES <= min_bytes <= 4096:
        raise ValueError(f"min_bytes must be between {PREFIX_BYTES} and 4096")
    layout = SuffixLayout(min_bytes)
    # Shuffle a text hash with each suffix only when `doc_id` does not uniquely identify a row.
    ids_are_unique = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .isEmpty()
    )
    variant = "0L" if ids_are_unique else "xxhash64(text)"
    keyed_docs = stash_input_columns(docs, doc_id="bigint(doc_id)", variant=variant)
    text = to_utf8(own("text"))
    texts = keyed_docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "variant", text.alias("text")
    )

    def find_matches(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            find_bucket_matches(*unpack_bucket(bucket, layout), layout)
        ).combine_chunks()

    with short_lived_results(keep_last=True):
        matches = stage_to_storage(
            partition_suffixes(texts, layout, bucket_suffixes)
            .groupBy("bucket")
            .applyInArrow(find_matches, MATCH_SCHEMA)
        )
    spans = (
        _resolve_repeats(matches)
        .groupBy("doc_id", "variant")
        .agg(collect_list("span").alias("spans"))
    )
    remove_spans_udf = arrow_udf(
        _cut, "kept BINARY, removed ARRAY<STRUCT<start: INT, stop: INT>>"
    ).asNondeterministic()
    results = keyed_docs.join(spans, ["doc_id", "variant"], "left").withColumn(
        "cut", remove_spans_udf(text, "spans")
    )
    return restore_input_columns(results, kept="cut.kept", removed="cut.removed")


def _resolve_repeats(matches: DataFrame) -> DataFrame:
    """Return duplicate spans within buckets, and across buckets where a splitter divided a run of equal prefixes."""
    spans = matches.selectExpr(
        "doc_id", "variant", "shiftleft(bigint(start), 32) + stop AS span", "window"
    )
    boundary_spans = spans.filter("window IS NOT NULL")
    id_bounds = boundary_spans.groupBy("window").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    cross_bucket = salted_join(
        boundary_spans, id_bounds.filter("first < last"), ["window"], "span"
    ).filter("doc_id > first")
    return (
        spans.filter("window IS NULL")
        .drop("window")
        .union(cross_bucket.select("doc_id", "variant", "span"))
    )


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    result_type = pa.struct({"kept": pa.binary(), "removed": pa.list_(span_type)})
    for texts, spans in batches:
        spans_by_text = iter(spans)
        for text_batch in batch_texts(texts):
            yield pa.array(
                [
                    _remove_spans(text, next(spans_by_text).values)
                    for text in text_batch
                ],
                result_type,
            )


def _remove_spans(
    text: bytes, spans: pa.Array | None
) -> tuple[bytes, list[tuple[int, int]]]:
    """Merge overlapping or adjacent spans and remove them. Return the remaining text and the merged spans."""
    if spans is None:
        return text, []
    starts, stops = np.divmod(np.sort(spans.to_numpy()), 2**32)
    stops = np.maximum.accumulate(stops)
    is_gap = starts[1:] > stops[:-1]
    starts, stops = (
        starts[np.append(True, is_gap)].tolist(),
        stops[np.append(is_gap, True)].tolist(),
    )
    return b"".join(
        text[begin:end] for begin, end in zip([0, *stops], [*starts, None])
    ), list(zip(starts, stops))
