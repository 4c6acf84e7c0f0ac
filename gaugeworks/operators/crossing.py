"""Finding when a series is next at or below a threshold that varies per query."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from gaugeworks.functions import exprs, with_columns
from gaugeworks.operators.slicing import Cuts


def with_first_at_or_below(
    queries: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `found_at` to each query: the earliest `at` of its key with `at > after` and `value <= level`.

    `queries` has distinct rows with the keys, `after` and `level`. `points` has the keys, a `point_id`
    that is unique within a key, an integer `at` and a finite `value`.

    A range join would compare each query with every later point, which is quadratic for a dense series.
    Instead, each query searches at most two slices of the points: the one it starts in, and the first later
    one whose minimum is at or below `level`. Finding that slice, or a point within a slice, takes logarithmic time.
    """
    keys, columns = list(keys), queries.columns
    boundaries = Cuts.sample(points, [*keys, "at", "point_id"])
    with_start_slice = boundaries.count_passed(
        with_columns(queries, at="after + 1", point_id="bigint(NULL)"), "_own"
    )
    query_slices = _with_later_slice(with_start_slice, points, keys, boundaries)
    query_slices = query_slices.selectExpr(
        *columns, "explode(array_compact(array(_own, _later))) AS _slice"
    )

    def search_slice(slice_queries: pa.Table, series: pa.Table) -> pa.Table:
        series = series.sort_by("at")
        starts = np.searchsorted(
            series["at"].to_numpy(), slice_queries["after"].to_numpy(), side="right"
        )
        match_indices = _find_first_at_or_below(
            series["value"].to_numpy(), starts, slice_queries["level"].to_numpy()
        )
        match_times = series["at"].take(
            pa.array(match_indices, mask=match_indices == series.num_rows)
        )
        return slice_queries.select(columns).append_column("found_at", match_times)

    # Alias the keys: queries and points usually come from one table, and cogroup needs distinct columns on each side.
    aliased_keys = (f"{key} AS {key}" for key in keys)
    sliced_points = boundaries.count_passed(points, "_slice").selectExpr(
        *aliased_keys, "_slice", "at", "value"
    )
    schema = with_columns(queries, found_at="0L").schema.simpleString()
    matches = (
        query_slices.groupBy(*keys, "_slice")
        .cogroup(sliced_points.groupBy(*keys, "_slice"))
        .applyInArrow(search_slice, schema)
    )
    return matches.groupBy(columns).agg(*exprs("min(found_at) AS found_at"))


def _with_later_slice(
    queries: DataFrame, points: DataFrame, keys: list[str], boundaries: Cuts
) -> DataFrame:
    """Add `_later`: the key's first slice after `_own` whose minimum is at or below the query's `level`, or null."""
    # Each slice contains at most two boundary keys, so at most 2 * MAX_SLICES minima are collected.
    minima_by_key = (
        boundaries.count_passed(boundaries.rows_of_cut_keys(points, keys), "_slice")
        .groupBy(*keys, "_slice")
        .agg(*exprs("double(min(value)) AS low"))
        .groupBy(keys)
        .agg(
            *exprs(
                "min(_slice) AS _first",
                "sort_array(collect_list(struct(_slice, low))).low AS lows",
            )
        )
        .toArrow()
    )
    # A key's slices are consecutive, so each key maps to one contiguous range of the flattened minima.
    minima = pc.list_flatten(minima_by_key["lows"]).to_numpy()
    sizes = pc.list_value_length(minima_by_key["lows"]).to_numpy()
    key_ranges = (
        minima_by_key.drop_columns("lows")
        .append_column("_size", [sizes])
        .append_column("_end", [np.cumsum(sizes)])
    )

    def search_minima(starts: pa.Array, thresholds: pa.Array) -> pa.Array:
        return pa.array(
            _find_first_at_or_below(minima, starts.to_numpy(), thresholds.to_numpy())
        )

    joined = queries.join(
        broadcast(queries.sparkSession.createDataFrame(key_ranges)), keys, "left"
    )
    start_index = expr(
        "nvl(least(_end - _size + greatest(_own + 1 - _first, 0), _end), 0)"
    )
    matches = joined.withColumn(
        "_index", arrow_udf(search_minima, "BIGINT")(start_index, "level")
    )
    return with_columns(
        matches, _later="if(_index < _end, int(_first + _index - (_end - _size)), NULL)"
    )


def _find_first_at_or_below(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is at most its threshold, or `len(values)` if none.

    The searches are vectorized over a segment tree of minima. They ascend and then descend the tree,
    skipping blocks whose minimum exceeds the threshold.
    """
    height = len(values).bit_length()
    minima = [
        np.pad(
            values.astype(float), (0, 2**height - len(values)), constant_values=-np.inf
        )
    ]
    for _ in range(height):
        minima.append(np.minimum(minima[-1][::2], minima[-1][1::2]))
    # Each tree level is checked twice while ascending, which is always enough to reach a block of the next level.
    indices = starts
    for tree_level in [*sorted(2 * list(range(height))), *reversed(range(height))]:
        blocks = indices >> tree_level
        indices = np.where(
            minima[tree_level][blocks] > thresholds, (blocks + 1) << tree_level, indices
        )
    return indices
