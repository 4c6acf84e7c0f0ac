"""Run streaming queries until all available data is processed."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from gaugeworks.functions import exprs
from gaugeworks.functions.numbers import floor_div
from gaugeworks.functions.times import HOUR, from_micros, to_micros
from gaugeworks.session import default_settings, get_parallelism
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import Workspace, materialize, short_lived_results

# Target rows per chunk of an ordered backlog. An arrival hour is never split, even if it exceeds this size.
PORTION_ROWS = 2_000_000_000
_STEPS_PER_BATCH = 2**24

# Without a watermark, state is never evicted, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `handler(batch, batch_id)` for each new micro-batch, checkpointing under `progress/<name>`.

    The last batch may be replayed after a restart. Anything `handler` materializes is cleaned up when it returns.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with short_lived_results():
            handler(batch, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_with_cleanup)
        .trigger(availableNow=True)
    )
    defaults = _ROCKSDB_STATE_CONF | {
        "spark.sql.shuffle.partitions": str(get_parallelism(workspace.spark))
    }
    with default_settings(workspace.spark, defaults):
        query = writer.option(
            "checkpointLocation", workspace.path("progress", name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_chunked_handler(
    handler: Callable[[DataFrame, int], None], arrival_col: str
) -> Callable[[DataFrame, int], None]:
    """Wrap `handler(chunk, step)` to process large micro-batches in chunks ordered by `arrival_col`.

    Shuffles and intermediate results then scale with the chunk size rather than the backlog. Steps increase with
    each chunk and are stable across replays, so tables skip chunks that they have already committed.
    """

    def process_chunks(batch: DataFrame, batch_id: int) -> None:
        for step, chunk in enumerate(
            _split_batch(batch, arrival_col), start=batch_id * _STEPS_PER_BATCH
        ):
            with short_lived_results():
                handler(chunk, step)

    return process_chunks


def _split_batch(batch: DataFrame, arrival_col: str) -> list[DataFrame]:
    """Split a batch into chunks at hour boundaries. Rows with a null arrival time go in the first chunk."""
    hourly_counts = (
        batch.groupBy(*exprs(f"{floor_div(to_micros(arrival_col), HOUR)} AS hour"))
        .count()
        .dropna()
    )
    boundaries, chunk_size = [], 0
    for hour, count in sorted(hourly_counts.collect()):
        if chunk_size and chunk_size + count > PORTION_ROWS:
            boundaries.append(from_micros(f"{hour * HOUR}L"))
            chunk_size = 0
        chunk_size += count
    if not boundaries:
        return [batch]
    # Filters are not pushed down to a micro-batch's files. A sorted copy allows data skipping via Parquet statistics.
    sorted_batch = materialize(batch.sortWithinPartitions(arrival_col))
    first_filter = f"{arrival_col} IS NULL OR {arrival_col} < {boundaries[0]}"
    last_filter = f"{arrival_col} >= {boundaries[-1]}"
    middle_filters = (
        f"{arrival_col} >= {start} AND {arrival_col} < {end}"
        for start, end in pairwise(boundaries)
    )
    return [
        sorted_batch.filter(condition)
        for condition in (first_filter, *middle_filters, last_filter)
    ]


def upsert_streaming_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    name: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the stored table `name` and return that table."""
    table = VersionedTable(workspace, name, aggregate.schema.toDDL(), partition_by)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Evaluating a batch advances Spark's state, so evaluate it exactly once, even on a replay.
        # The merge runs in the workspace's session, since the stream's has no adaptive query execution.
        table.upsert(materialize(batch, workspace.spark), keys, batch_id)

    process_available_batches(aggregate, workspace, name, upsert_batch, "update")
    return table.read()
