"""Grouping adjacent rows into runs and sessions (gaps and islands)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import floor_div


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, aggregates: Mapping[str, str]
) -> DataFrame:
    """Merge each key's integer intervals `[span_start, span_end]` that are at most `max_gap` apart.

    `aggregates` maps each additional column to its aggregate function, such as `sum` or `max`.
    All spans of a key are processed in one task, so pre-aggregate them per period: their number
    then depends on the length of the history rather than on the key's row count.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY span_start, span_end"
    previous_max_end = f"max(span_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_columns(spans, _opens=f"span_start - {previous_max_end} > {max_gap}")
    numbered = with_columns(flagged, _span=f"count_if(_opens) OVER ({window})")
    bounds = ("min(span_start) AS span_start", "max(span_end) AS span_end")
    return (
        numbered.groupBy(*keys, "_span")
        .agg(*exprs(*bounds, *_merge_aggregates(aggregates)))
        .drop("_span")
    )


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, str],
    block_size: int = 65_536,
) -> DataFrame:
    """Return one row per run of consecutive integers in `position`, from `span_start` to `span_end`.

    Positions must be unique within a key. Runs are detected per block, and only those that touch
    a block boundary (at most two per block) are considered for merging across blocks.
    """
    blocked = with_columns(df, _block=floor_div(position, block_size))
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)}, _block ORDER BY {position})"
    block_runs = (
        with_columns(blocked, _run=f"pmod({position}, {block_size}) - {row_number}")
        .groupBy(*keys, "_block", "_run")
        .agg(
            *exprs(
                f"min({position}) AS span_start",
                f"max({position}) AS span_end",
                *_merge_aggregates(aggregates),
            )
        )
    )
    at_boundary = f"pmod(span_start, {block_size}) = 0 OR pmod(span_end, {block_size}) = {block_size - 1}"
    rekeyed_runs = with_columns(block_runs, _block=f"if({at_boundary}, NULL, _block)")
    return merge_spans(rekeyed_runs, [*keys, "_block"], 1, aggregates).drop("_block")


def _merge_aggregates(aggregates: Mapping[str, str]) -> list[str]:
    return [
        f"{agg_func}({column}) AS {column}" for column, agg_func in aggregates.items()
    ]
