"""Fitting one small iterative model per group."""

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gaugeworks.functions import exprs, with_columns
from gaugeworks.operators.joins import lookup_join
from gaugeworks.workspace import drop_results, materialize, short_lived_results

State = dict[str, float]

_SHARDS_PER_TASK = 8
_MAX_BROADCAST_STATES = 100_000


class GroupFit(Protocol):
    """An iterative model updated only from small partial summaries, so a group's rows can span many tasks."""

    def start(self) -> State:
        """Return the initial state."""

    def summarise(self, state: State, rows: np.ndarray) -> np.ndarray:
        """Reduce a subset of the rows, given as a matrix, to the vector of statistics needed for the next update."""

    def advance(self, state: State, summaries: np.ndarray) -> tuple[State, bool]:
        """Combine the summaries of all rows and return the next state and whether it is final."""


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    model: GroupFit,
    max_task_rows: int = 250_000,
) -> DataFrame:
    """Fit `model` to each group and return one row per group, with its final state as columns.

    Rows are deduplicated first, and the model receives each row's count as the last column. A group with
    at most `max_task_rows` distinct rows runs all its iterations in one task, which avoids a table scan
    per iteration. Larger groups are sharded and take one Spark job per iteration.
    """
    keys = list(keys)
    row_counts = materialize(
        df.groupBy(*keys, *columns).agg(*exprs("count(*) AS _copies"))
    )
    large_groups = materialize(
        row_counts.groupBy(keys)
        .agg(*exprs("count(*) AS _size"))
        .filter(f"_size > {max_task_rows}")
    )
    vectors = row_counts.selectExpr(
        *keys, f"array({', '.join(columns)}, double(_copies)) AS row"
    )
    initial_fields = ", ".join(
        f"double('{value}') AS {name}" for name, value in model.start().items()
    )
    states = large_groups.selectExpr(
        *keys, f"struct({initial_fields}) AS state", "false AS done"
    )

    def fit_group(group: pa.Table) -> pa.Table:
        matrix = _to_matrix(group["row"].combine_chunks())
        state, done = model.start(), False
        while not done:
            state, done = model.advance(
                state, np.array([model.summarise(state, matrix)])
            )
        return _state_row(group.select(keys), model, state, done)

    def fit_small_groups(small_groups: DataFrame) -> DataFrame:
        return small_groups.groupBy(keys).applyInArrow(
            fit_group, states.schema.simpleString()
        )

    if large_groups.isEmpty():
        return fit_small_groups(vectors).select(*keys, "state.*")
    with_sizes = lookup_join(vectors, large_groups, keys, "row", "left")
    shard_expr = f"pmod(xxhash64(row), ceil(_size * {_SHARDS_PER_TASK} / {max_task_rows})) AS shard"
    shards = (
        with_sizes.filter("_size > 0")
        .groupBy(*keys, *exprs(shard_expr))
        .agg(*exprs("collect_list(row) AS rows"))
    )
    large_group_states = _fit_shards(materialize(shards), states, keys, model)
    return (
        fit_small_groups(with_sizes.filter("_size IS NULL"))
        .union(large_group_states)
        .select(*keys, "state.*")
    )


def _fit_shards(
    shards: DataFrame, states: DataFrame, keys: list[str], model: GroupFit
) -> DataFrame:
    def summarise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["state"].to_pylist(), batch["rows"])
            summaries = pa.array(
                [
                    model.summarise(state, _to_matrix(rows.values))
                    for state, rows in pairs
                ]
            )
            yield batch.select([*keys, "state", "done"]).append_column(
                "summary", summaries
            )

    def update_state(group: pa.Table) -> pa.Table:
        state, done = model.advance(
            group["state"][0].as_py(), np.array(group["summary"].to_pylist())
        )
        return _state_row(group.select(keys), model, state, done)

    state_schema = states.schema.simpleString()
    summary_schema = with_columns(states, summary="array(0D)").schema.simpleString()
    with short_lived_results(keep_last=True) as results:
        # Only groups that are too large for one task have a state here, a few hundred bytes each.
        while num_active := (active_states := states.filter("NOT done")).count():
            active_shards = shards.join(
                (
                    broadcast(active_states)
                    if num_active <= _MAX_BROADCAST_STATES
                    else active_states
                ),
                keys,
            )
            summaries = active_shards.mapInArrow(
                summarise_shards, summary_schema
            ).groupBy(keys)
            states = materialize(
                summaries.applyInArrow(update_state, state_schema).union(
                    states.filter("done")
                )
            )
            drop_results(results, keep=1)
    return states


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _state_row(keys: pa.Table, model: GroupFit, state: State, done: bool) -> pa.Table:
    state_array = pa.array(
        [state], pa.struct(dict.fromkeys(model.start(), pa.float64()))
    )
    return (
        keys.slice(0, 1)
        .append_column("state", state_array)
        .append_column("done", pa.array([bool(done)]))
    )
