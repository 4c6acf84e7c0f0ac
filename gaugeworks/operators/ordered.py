"""Window functions for window partitions that are too large for one task.

A regular window sends all rows of a key to one task, or the whole table when there is no key.
Here rows are range-partitioned by `(keys, order)` into slices of roughly equal size. Each slice runs
a regular window in its own task, using a few overlap rows or partial aggregates from earlier slices.

`order` is a list of SQL expressions, each ascending with nulls first, that together uniquely identify
a row within its key. The input is counted and sampled before the result is planned, so it must be
deterministic; `materialize` it first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gaugeworks.functions import exprs, with_columns
from gaugeworks.operators.slicing import MAX_SLICES, Cuts


@dataclass(frozen=True)
class Running:
    """A running aggregate of `value` that can be computed per slice. Ignores nulls, and is null if there are no values.

    The SQL templates define how to aggregate over ordered rows, how to aggregate a whole slice in any order,
    and how to merge the result within a slice (`near`) with that of the preceding slices (`far`).
    """

    value: str
    over_window: str
    over_slice: str
    combined: str

    @classmethod
    def total(cls, value: str) -> "Running":
        """Create a running sum."""
        return cls(
            value,
            "sum({value})",
            "sum({value})",
            "coalesce({near} + {far}, {near}, {far})",
        )

    @classmethod
    def highest(cls, value: str) -> "Running":
        """Create a running maximum."""
        return cls(value, "max({value})", "max({value})", "greatest({near}, {far})")

    @classmethod
    def latest(cls, value: str) -> "Running":
        """Create an aggregate that returns the last non-null value."""
        return cls(
            value,
            "last({value}, true)",
            "max_by({value}, nvl2({value}, {place}, NULL))",
            "nvl({near}, {far})",
        )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    offset: int = 1,
    default_to_own: bool = False,
) -> DataFrame:
    """Add `previous_<column>`: the column's value `offset` rows earlier within the key.

    If there is no such row the result is null, or the current row's value when `default_to_own` is set.
    The last few rows of each slice are replicated to the next one, so only one shuffle is needed.
    """
    if offset < 1:
        raise ValueError(f"The offset must be at least 1, got {offset}.")
    boundaries = Cuts.sample(df, [*keys, *order], overlap=offset)
    # Boundaries come in pairs: the start of the overlap with the next slice, then the start of that slice.
    sliced = with_columns(
        boundaries.count_passed(df, "_zone"),
        _slice="explode(sequence(_zone >> 1, _zone + 1 >> 1))",
    )
    window = _window_spec(keys, order)
    lag_exprs = {
        f"previous_{column}": f"lag({column}, {offset}, {column if default_to_own else 'NULL'}) OVER ({window})"
        for column in columns
    }
    lagged = with_columns(
        sliced.repartitionById(boundaries.count // 2 + 1, "_slice"), **lag_exprs
    )
    return lagged.filter("_slice = _zone >> 1").drop("_zone", "_slice")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Running],
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over all preceding rows of the key, excluding the current row.

    The output is sorted by `(keys, order)` within and across partitions. If `df` is the result of an
    aggregation, its input can be passed as `spread_like` to sample the slice boundaries more cheaply.
    """
    boundaries = Cuts.sample(
        df if spread_like is None else spread_like, [*keys, *order]
    )
    window = (
        f"{_window_spec(keys, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    within_slice = with_columns(
        boundaries.count_passed(df, "_slice").repartitionById(
            boundaries.count + 1, "_slice"
        ),
        **{
            name: f"{agg.over_window.format(value=agg.value)} OVER ({window})"
            for name, agg in aggregates.items()
        },
    )
    if not boundaries.count:
        return within_slice.drop("_slice")
    # Only one key can span each boundary, so at most MAX_SLICES rows are broadcast.
    carryover = _aggregate_preceding_slices(df, keys, boundaries, aggregates)
    join_condition = " AND ".join(
        f"{column} <=> _carried_{column}" for column in (*keys, "_slice")
    )
    return with_columns(
        within_slice.join(broadcast(carryover), expr(join_condition), "left"),
        **{
            name: agg.combined.format(near=name, far=f"_carried_{name}")
            for name, agg in aggregates.items()
        },
    ).drop("_slice", *carryover.columns)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key. The output is sorted by `(keys, order)`."""
    counted = with_running_aggregates(
        df, keys, order, {output_col: Running.total("1L")}
    )
    return with_columns(counted, **{output_col: f"coalesce({output_col}, 0) + 1"})


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join((*keys, '_slice'))} ORDER BY {', '.join(order)}"


def _aggregate_preceding_slices(
    df: DataFrame,
    keys: Sequence[str],
    boundaries: Cuts,
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """For each slice that continues a key, aggregate that key's rows in all preceding slices."""
    df = boundaries.rows_of_cut_keys(df, keys)
    agg_exprs = [
        f"{agg.over_slice.format(value=agg.value, place=boundaries.place)} AS {name}"
        for name, agg in aggregates.items()
    ]
    per_slice = (
        boundaries.count_passed(df, "_slice")
        .groupBy(*keys, "_slice")
        .agg(*exprs(*agg_exprs))
    )
    # This window processes one row per slice. Without keys they all share one partition, which is
    # specified explicitly because Spark warns about unpartitioned windows.
    partition_clause = (
        f"PARTITION BY {', '.join(keys)}"
        if keys
        else f"PARTITION BY _slice div {MAX_SLICES}"
    )
    over_clause = f"OVER ({partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return per_slice.selectExpr(
        *(f"{column} AS _carried_{column}" for column in (*keys, "_slice")),
        *(
            f"{agg.over_window.format(value=name)} {over_clause} AS _carried_{name}"
            for name, agg in aggregates.items()
        ),
        f"count(*) {over_clause} AS _earlier_slices",
    ).filter("_earlier_slices > 0")
