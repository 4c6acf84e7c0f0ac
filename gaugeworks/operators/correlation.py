"""Linking correlated time series without materializing every pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, with_columns
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.ordered import Running, with_running_aggregates
from gaugeworks.workspace import materialize

MAX_BLOCK_POINTS = 2_000_000
_TICKS_PER_SLAB = 4096
_MARGIN = 1e-6

Series = tuple[np.ndarray, np.ndarray]


def find_correlated_edges(
    points: DataFrame,
    scope: str,
    min_correlation: float,
    min_overlap: int,
    max_block_series: int = 512,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as the full correlation graph.

    `points` has one `value` per scope, `name` and integer `tick`. Two series in a scope are correlated
    if they share at least `min_overlap` ticks, over which neither is constant and the Pearson coefficient
    is at least `min_correlation`. The shared ticks differ for every pair, so time overlap is the only
    exact way to prune pairs. Each task compares two blocks of series using matrix products, so no pair is
    compared in two tasks, and emits only a spanning forest, which has fewer edges than the task has series.
    """
    series = materialize(
        points.groupBy(scope, "name")
        .agg(*exprs("sort_array(collect_list(struct(tick, value))) AS points"))
        .selectExpr(scope, "name", "points.tick AS ticks", "points.value AS `values`")
        .filter(
            f"size(ticks) >= {min_overlap} AND array_min(`values`) < array_max(`values`)"
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        names = tile["name"].to_pylist()
        tile_series = [
            (t.values.to_numpy(), v.values.to_numpy())
            for t, v in zip(tile["ticks"], tile["values"])
        ]
        block_ids = tile["block"].to_numpy()
        anchors = np.flatnonzero(block_ids == block_ids.min())
        others = np.flatnonzero(block_ids == block_ids.max())
        forest = _build_spanning_forest(
            tile_series, anchors, others, min_correlation, min_overlap
        )
        edges = [{"one": names[i], "other": names[j]} for i, j in forest]
        return pa.Table.from_pylist(
            edges, pa.schema({"one": pa.string(), "other": pa.string()})
        )

    return (
        _assign_tiles(series, scope, max_block_series)
        .groupBy(scope, "tile")
        .applyInArrow(find_tile_edges, "one STRING, other STRING")
    )


def _assign_tiles(series: DataFrame, scope: str, max_block_series: int) -> DataFrame:
    """Replicate series across tiles so that any two in a scope that overlap in time share a tile.

    A scope that fits in one block is a single tile. Larger scopes are split into blocks ordered by first
    tick, and each pair of blocks with overlapping time ranges forms a tile.
    """
    block_fraction = (
        f"greatest(1D / {max_block_series}, size(ticks) / {MAX_BLOCK_POINTS})"
    )
    if (
        series.groupBy(scope)
        .agg(*exprs(f"sum({block_fraction}) AS blocks"))
        .filter("blocks > 1")
        .isEmpty()
    ):
        return with_columns(series, tile="0", block="0")
    ranked = with_running_aggregates(
        series, [scope], ["ticks[0]", "name"], {"filled": Running.total(block_fraction)}
    )
    blocked = materialize(with_columns(ranked, block="floor(nvl(filled, 0))"))
    spans = blocked.groupBy(scope, "block").agg(
        *exprs("min(ticks[0]) AS opens", "max(array_max(ticks)) AS closes")
    )
    tile_assignments = (
        spans.alias("early")
        .join(spans.alias("late"), scope)
        .filter("early.block <= late.block AND late.opens <= early.closes")
        .selectExpr(scope, "array(early.block, late.block) AS tile")
        .selectExpr("*", "explode(array_distinct(tile)) AS block")
    )
    return lookup_join(blocked, materialize(tile_assignments), [scope, "block"], "name")


def _build_spanning_forest(
    series: list[Series],
    anchors: np.ndarray,
    others: np.ndarray,
    min_correlation: float,
    min_overlap: int,
) -> list[tuple[int, int]]:
    """Return a spanning forest of the correlated pairs between `anchors` and `others`, both indices into `series`.

    Each anchor is tested in one batch against all its candidates that are not yet in its component.
    """
    candidates = _find_candidate_pairs(
        [series[i] for i in anchors],
        [series[j] for j in others],
        min_correlation,
        min_overlap,
    )
    labels = np.arange(len(series))
    edges = []
    for anchor, is_candidate in zip(
        anchors, np.triu(candidates, 1) if anchors[0] == others[0] else candidates
    ):
        targets = others[is_candidate & (labels[others] != labels[anchor])]
        if len(targets):
            targets = targets[
                _are_correlated(
                    series[anchor], [series[j] for j in targets], min_correlation
                )
            ]
            merged_labels, first_indices = np.unique(labels[targets], return_index=True)
            labels[np.isin(labels, merged_labels)] = labels[anchor]
            edges += [(anchor, target) for target in targets[first_indices]]
    return edges


def _find_candidate_pairs(
    anchors: list[Series],
    others: list[Series],
    min_correlation: float,
    min_overlap: int,
) -> np.ndarray:
    """Return an `anchors` by `others` mask of the pairs that are correlated or numerically inconclusive."""
    sides = [
        _flatten_series([(ticks, values - values.mean()) for ticks, values in side])
        for side in (anchors, others)
    ]
    common_ticks = np.intersect1d(sides[0][1], sides[1][1])
    sums = np.zeros((6, len(anchors), len(others)))
    for start in range(0, len(common_ticks), _TICKS_PER_SLAB):
        (has_x, x), (has_y, y) = (
            _dense(*side, common_ticks[start : start + _TICKS_PER_SLAB])
            for side in sides
        )
        sums += [
            has_x @ has_y.T,
            x @ has_y.T,
            has_x @ y.T,
            x**2 @ has_y.T,
            has_x @ (y**2).T,
            x @ y.T,
        ]

    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    scaled_var_x = np.maximum(n * sum_xx - sum_x**2, 0)
    scaled_var_y = np.maximum(n * sum_yy - sum_y**2, 0)
    near_constant = (scaled_var_x <= _MARGIN * n * sum_xx) | (
        scaled_var_y <= _MARGIN * n * sum_yy
    )
    meets_threshold = n * sum_xy - sum_x * sum_y >= (
        min_correlation - _MARGIN
    ) * np.sqrt(scaled_var_x * scaled_var_y)
    return (n >= min_overlap) & (meets_threshold | near_constant)


def _are_correlated(
    one: Series, others: list[Series], min_correlation: float
) -> np.ndarray:
    """Check the exact Pearson correlation of `one` with each of `others` over their shared ticks.

    Every series in `others` must share at least one tick with `one`.
    """
    series_id, tick_index, y = _select_at_ticks(*_flatten_series(others), one[0])
    starts = np.flatnonzero(np.diff(series_id, prepend=-1))
    counts = np.bincount(series_id)
    # Subtract the first value before mean-centring so that a constant series becomes exactly zero.
    x, y = (values - values[starts][series_id] for values in (one[1][tick_index], y))
    x, y = (
        values - (np.bincount(series_id, values) / counts)[series_id]
        for values in (x, y)
    )
    norm_product = np.sqrt(np.bincount(series_id, x**2)) * np.sqrt(
        np.bincount(series_id, y**2)
    )
    return (norm_product > 0) & (
        np.bincount(series_id, x * y) >= min_correlation * norm_product
    )


def _flatten_series(series: list[Series]) -> tuple[np.ndarray, ...]:
    """Return parallel arrays with the series index, tick and value of every point."""
    series_id = np.repeat(np.arange(len(series)), [len(ticks) for ticks, _ in series])
    return series_id, *map(np.concatenate, zip(*series))


def _select_at_ticks(
    series_id: np.ndarray, tick: np.ndarray, value: np.ndarray, ticks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter points to those at the sorted `ticks`, replacing each point's tick with its index in `ticks`."""
    tick_index = np.minimum(np.searchsorted(ticks, tick), len(ticks) - 1)
    is_match = ticks[tick_index] == tick
    return series_id[is_match], tick_index[is_match], value[is_match]


def _dense(
    series_id: np.ndarray, tick: np.ndarray, value: np.ndarray, ticks: np.ndarray
) -> np.ndarray:
    """Return two dense matrices of series by `ticks`: a presence mask and the values."""
    rows, columns, values = _select_at_ticks(series_id, tick, value, ticks)
    matrices = np.zeros((2, series_id[-1] + 1, len(ticks)))
    matrices[0, rows, columns], matrices[1, rows, columns] = 1, values
    return matrices
