"""Consume topics and deduplicate redelivered messages, however late they arrive.

Processed offsets are stored as contiguous ranges per topic partition. This state grows with the number of offset gaps
rather than the number of messages, so it needs no watermark. Only ids are shuffled to detect redeliveries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, quoted, with_columns
from gaugeworks.operators.joins import broadcast_if_small
from gaugeworks.operators.spans import consecutive_runs, merge_spans
from gaugeworks.sources.topics import MESSAGE_ID, MessageSource, deduplicate_messages
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.streaming.runner import process_available_batches
from gaugeworks.workspace import Workspace, materialize

_PARTITION_KEYS = ["topic", "partition_id"]
# Bin the range join: an offset is compared only with ranges that overlap its block of 2^10 offsets.
_BLOCK_BITS = 10


def consume_messages(
    source: MessageSource,
    workspace: Workspace,
    name: str,
    handler: Callable[[DataFrame, int], None],
    topic: str | None = None,
) -> None:
    """Call `handler(messages, batch_id)` with each micro-batch's new messages, optionally filtered by topic.

    After a restart, the last batch may be replayed with the same messages.
    """
    schema_ddl = "topic STRING, partition_id BIGINT, span_start BIGINT, span_end BIGINT"
    offsets_table = VersionedTable(workspace, f"seen_offsets/{name}", schema_ddl)

    def process_new_messages(batch: DataFrame, batch_id: int) -> None:
        if offsets_table.has_reached(batch_id):
            return
        ids = batch.groupBy(*MESSAGE_ID).count()
        ranges = offsets_table.read()
        ids = materialize(
            with_columns(ids, is_known="false")
            if offsets_table.step is None
            else _flag_known_ids(ids, ranges)
        )
        redelivered_ids = broadcast_if_small(ids.filter("is_known OR count > 1"))
        unique_messages = batch.join(redelivered_ids, list(MESSAGE_ID), "left_anti")
        batch_duplicates = batch.join(
            redelivered_ids.filter("NOT is_known"), list(MESSAGE_ID), "left_semi"
        )
        handler(unique_messages.union(deduplicate_messages(batch_duplicates)), batch_id)
        new_ranges = consecutive_runs(
            ids.filter("NOT is_known"), _PARTITION_KEYS, "msg_offset", {}
        )
        offsets_table.replace_partitions(
            merge_spans(ranges.unionByName(new_ranges), _PARTITION_KEYS, 1, {}),
            batch_id,
        )

    messages = source.stream().filter(f"topic = {quoted(topic)}" if topic else "true")
    process_available_batches(
        messages,
        workspace,
        name,
        process_new_messages if source.redelivers else handler,
    )


def _flag_known_ids(ids: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add `is_known`, which is true for ids within one of the offset ranges."""
    ids = materialize(with_columns(ids, block=f"msg_offset >> {_BLOCK_BITS}"))
    offset_bounds = ids.groupBy(_PARTITION_KEYS).agg(
        *exprs("min(msg_offset) AS low", "max(msg_offset) AS high")
    )
    blocks_expr = f"sequence(greatest(span_start, low) >> {_BLOCK_BITS}, least(span_end, high) >> {_BLOCK_BITS})"
    overlapping = ranges.join(offset_bounds, _PARTITION_KEYS).filter(
        "span_start <= high AND span_end >= low"
    )
    candidates = ids.join(
        with_columns(overlapping, block=f"explode({blocks_expr})"),
        [*_PARTITION_KEYS, "block"],
    )
    known_ids = candidates.filter(
        "msg_offset BETWEEN span_start AND span_end"
    ).selectExpr(*MESSAGE_ID, "true AS is_known")
    return ids.join(known_ids, list(MESSAGE_ID), "left").fillna({"is_known": False})
