"""Moving averages over a time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import floor_div
from gaugeworks.functions.times import to_micros
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.ordered import Running, with_running_aggregates
from gaugeworks.workspace import materialize

_WINDOWS_PER_TIME_BLOCK = 48


def centred_means(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    columns: Sequence[str],
    radius: int,
    max_frame_rows: int = 64,
    whole_keys: bool = False,
) -> DataFrame:
    """Replace each column with its moving average per key, over `radius` microseconds before and after each row.

    Spark's sliding frame recomputes the whole window for every row. That is fastest for short windows
    but quadratic for long ones, so keys with more than `max_frame_rows` rows in any window-sized time
    bucket are averaged from running sums instead.

    Set `whole_keys` for data known to be sparse, such as a regular grid. It skips the density check and the
    split into time blocks, so input already partitioned by key and sorted by time is not shuffled.
    """
    timed = df.selectExpr(
        id_col, key, time_col, *columns, f"{to_micros(time_col)} AS _at"
    )
    output_cols = [id_col, key, time_col, *columns]
    if whole_keys:
        return _means_by_sliding_frame(
            timed, [key], time_col, columns, f"INTERVAL {radius} MICROSECONDS"
        ).select(output_cols)
    bucket_counts = timed.groupBy(key, *exprs(floor_div("_at", 2 * radius))).count()
    dense_keys = materialize(
        bucket_counts.filter(f"count > {max_frame_rows}").select(key).distinct()
    )
    if dense_keys.isEmpty():
        return _means_by_blocks(timed, key, columns, radius).select(output_cols)
    flagged = lookup_join(
        timed, with_columns(dense_keys, _dense="true"), [key], id_col, "left"
    )
    sparse_means = _means_by_blocks(
        flagged.filter("_dense IS NULL"), key, columns, radius
    )
    dense_means = _means_by_running_sums(
        flagged.filter("_dense"), key, time_col, id_col, columns, radius
    )
    return sparse_means.select(output_cols).union(dense_means.select(output_cols))


def _means_by_sliding_frame(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    radius: int | str,
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {time_col} RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
    return with_columns(
        df, **{column: f"avg({column}) OVER ({window})" for column in columns}
    )


def _means_by_blocks(
    df: DataFrame, key: str, columns: Sequence[str], radius: int
) -> DataFrame:
    """Compute moving averages per time block, replicating rows near a boundary into the adjacent block."""
    block_size = 2 * radius * _WINDOWS_PER_TIME_BLOCK
    block_ids = f"sequence({floor_div(f'_at - {radius}', block_size)}, {floor_div(f'_at + {radius}', block_size)})"
    replicated = with_columns(df, _block=f"explode({block_ids})")
    averaged = _means_by_sliding_frame(
        replicated, [key, "_block"], "_at", columns, radius
    )
    return averaged.filter(f"_block = {floor_div('_at', block_size)}")


def _means_by_running_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    columns: Sequence[str],
    radius: int,
) -> DataFrame:
    """Compute moving averages from prefix and suffix sums over window-sized time buckets.

    Each window is a suffix of one bucket plus a prefix of the next. Both are running sums from the shared
    boundary, and every row emits a value event and a query event in each direction. Nothing is subtracted,
    so an extreme value affects the precision only of the windows that contain it.
    """
    event_exprs = [
        f"{direction}, {is_query}, {floor_div(time_expr, 2 * radius)}, {direction} * ({time_expr})"
        for direction in (1, -1)
        for is_query, time_expr in (
            (False, "_at"),
            (True, f"_at + {direction * radius}"),
        )
    ]
    events = df.selectExpr(
        "*", f"stack(4, {', '.join(event_exprs)}) AS (_direction, _asks, _cell, _place)"
    )
    events = with_columns(
        events, **{column: f"if(_asks, NULL, {column})" for column in columns}
    ).drop("_at")
    sums = {f"_sum_{column}": Running.total(column) for column in columns}
    counts = {
        f"_count_{column}": Running.total(f"nvl2({column}, 1L, NULL)")
        for column in columns
    }
    partials = with_running_aggregates(
        events, [key, "_cell", "_direction"], ["_place", "_asks", id_col], sums | counts
    )
    means = (
        f"sum(_sum_{column}) / sum(_count_{column}) AS {column}" for column in columns
    )
    return partials.filter("_asks").groupBy(id_col, key, time_col).agg(*exprs(*means))
