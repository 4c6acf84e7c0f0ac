"""Evaluate series at given times. An evaluation at T uses the samples in the lookback window `(T - 5 minutes, T]`."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import ceil_div, floor_div
from gaugeworks.functions.times import (
    EPOCH,
    HOUR,
    MINUTE,
    SECOND,
    from_micros,
    duration_to_micros,
    timestamp_literal,
    to_micros,
)
from gaugeworks.operators.joins import lookup_join
from gaugeworks.plans.metrics.samples import (
    SERIES,
    group_by_minute,
    with_counter_resets,
    with_previous_point,
    get_time_range,
)

LOOKBACK = 5 * MINUTE
EVAL_TS = f"{from_micros('eval_at')} AS eval_ts"

_SERIES_STRUCT = f"struct({', '.join(SERIES)})"


class EvaluationTimes(Protocol):
    """The times at which series are evaluated."""

    def visible(self, samples: DataFrame) -> DataFrame:
        """Filter out samples that are too early or too late for any evaluation."""

    def attach(self, df: DataFrame) -> DataFrame:
        """Repeat each `minute` row for every `eval_at` whose lookback window overlaps `[first_at, last_at]`."""


@dataclass(frozen=True)
class Grid:
    """Evaluation times spaced `step` apart, from `start` to `end` inclusive."""

    start: datetime
    end: datetime
    step: timedelta = timedelta(minutes=1)

    def __post_init__(self):
        if self.step <= timedelta(0):
            raise ValueError(f"The step must be positive, got {self.step}.")

    @classmethod
    def instant(cls, at: datetime) -> "Grid":
        """Create a grid with a single evaluation time."""
        return cls(at, at)

    @classmethod
    def whole_minutes(cls, samples: DataFrame) -> "Grid":
        """Create a grid of every minute boundary from the first to the last sample."""
        min_ts, max_ts = get_time_range(samples)
        return cls(min_ts + (EPOCH - min_ts) % timedelta(minutes=1), max_ts)

    def next_time(self, time_expr: str) -> str:
        """Return SQL for the first grid time at or after `time_expr`, both in microseconds."""
        start = duration_to_micros(self.start - EPOCH)
        step = duration_to_micros(self.step)
        return f"({start}L + greatest({ceil_div(f'{time_expr} - ({start}L)', step)}, 0) * {step})"

    def visible(self, samples: DataFrame) -> DataFrame:
        earliest = self.start - timedelta(microseconds=LOOKBACK)
        return samples.filter(
            f"ts > {timestamp_literal(earliest)} AND ts <= {timestamp_literal(self.end)}"
        )

    def attach(self, df: DataFrame) -> DataFrame:
        first_eval = self.next_time("first_at")
        last_eval = (
            f"least(last_at + {LOOKBACK - 1}, {duration_to_micros(self.end - EPOCH)}L)"
        )
        eval_times = f"if({first_eval} <= {last_eval}, sequence({first_eval}, {last_eval}, {duration_to_micros(self.step)}), NULL)"
        return with_columns(df, eval_at=f"explode({eval_times})")


@dataclass(frozen=True)
class ExplicitEvaluationTimes:
    """Arbitrary evaluation times, given as distinct rows of `eval_at` and the series labels each applies to."""

    times: DataFrame

    def visible(self, samples: DataFrame) -> DataFrame:
        start, end = self.times.selectExpr(
            f"nvl(min(eval_at) - {LOOKBACK}, 0)", "nvl(max(eval_at), 0)"
        ).first()
        in_range = samples.filter(
            f"ts > {from_micros(str(start))} AND ts <= {from_micros(str(end))}"
        )
        with_minute = with_columns(
            in_range, minute=f"{ceil_div(to_micros('ts'), MINUTE)} - 1"
        )
        required_minutes = self._by_seen_minute().drop("eval_at").distinct()
        return lookup_join(
            with_minute, required_minutes, required_minutes.columns, _SERIES_STRUCT
        ).select(samples.columns)

    def attach(self, df: DataFrame) -> DataFrame:
        eval_times = self._by_seen_minute()
        joined = lookup_join(
            df, eval_times, eval_times.drop("eval_at").columns, _SERIES_STRUCT
        )
        return joined.filter(f"first_at <= eval_at AND last_at > eval_at - {LOOKBACK}")

    def _by_seen_minute(self) -> DataFrame:
        window_minutes = f"sequence({floor_div(f'eval_at - {LOOKBACK}', MINUTE)}, {ceil_div('eval_at', MINUTE)} - 1)"
        return with_columns(self.times, minute=f"explode({window_minutes})")


def latest_samples(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return the latest sample (`last_at`, `last_value`) in the lookback window per series and `eval_at`.

    Only the last sample at or before a grid time can be selected, so the rest are dropped before the shuffle.
    """
    latest_aggs = exprs(
        "max(last_at) AS last_at", "max_by(last_value, last_at) AS last_value"
    )
    candidates = (
        grid.visible(samples)
        .selectExpr(
            *SERIES, f"{to_micros('ts')} AS last_at", "sample_value AS last_value"
        )
        .groupBy(*SERIES, *exprs(f"{grid.next_time('last_at')} AS first_at"))
        .agg(*latest_aggs)
    )
    return grid.attach(candidates).groupBy(*SERIES, "eval_at").agg(*latest_aggs)


def gauge_values(samples: DataFrame, eval_times: EvaluationTimes) -> DataFrame:
    """Return the `last_value` in the lookback window per series and `eval_at`. The times need not be on a grid."""
    minutes = group_by_minute(eval_times.visible(samples), ends_inclusive=True)
    evaluated = eval_times.attach(
        with_columns(
            minutes, first_at="points[0].at", last_at="element_at(points, -1).at"
        )
    )
    latest = with_columns(
        evaluated, point="element_at(filter(points, point -> point.at <= eval_at), -1)"
    )
    return latest.groupBy(*SERIES, "eval_at").agg(
        *exprs("max_by(point.value, point.at) AS last_value")
    )


def lookback_summaries(samples: DataFrame, eval_times: EvaluationTimes) -> DataFrame:
    """Return `last_value` and, for counters, `rate_per_second` per series and `eval_at`, omitting empty windows."""
    minutes = with_counter_resets(
        group_by_minute(eval_times.visible(samples), ends_inclusive=True)
    )
    minutes = with_columns(minutes, first_at="opening.at", last_at="closing.at")
    # Partition each series by hour, replicating the trailing minutes into the next hour to cover its lookback.
    hours_expr = f"explode(sequence({floor_div('first_at', HOUR)}, {floor_div(f'last_at + {LOOKBACK}', HOUR)}))"
    evaluated = eval_times.attach(
        with_previous_point(with_columns(minutes, hour=hours_expr), "hour")
    )

    def in_window_sql(start: str, end: str) -> str:
        return f"{start} > eval_at - {LOOKBACK} AND {end} <= eval_at"

    windowed_minutes = with_columns(
        evaluated.filter(f"hour = {floor_div('eval_at', HOUR)}"),
        seen=f"if({in_window_sql('first_at', 'last_at')}, points, filter(points, p -> {in_window_sql('p.at', 'p.at')}))",
        lost=f"aggregate(drops, 0D, (total, d) -> total + if({in_window_sql('d.from_at', 'd.to_at')}, d.lost, 0))",
    )
    summaries = (
        with_columns(
            windowed_minutes, opening="get(seen, 0)", closing="try_element_at(seen, -1)"
        )
        .groupBy(*SERIES, "hour", "eval_at")
        .agg(
            *exprs("sum(size(seen)) AS samples", "sum(lost) AS lost"),
            *exprs(
                "min(opening.at) AS first_at",
                "min_by(opening.value, opening.at) AS first_value",
            ),
            *exprs(
                "max(closing.at) AS last_at",
                "max_by(closing.value, closing.at) AS last_value",
            ),
        )
    )
    return _with_rate(summaries.filter("samples > 0")).select(
        *SERIES, "eval_at", "last_value", "rate_per_second"
    )


def _with_rate(summaries: DataFrame) -> DataFrame:
    """Add `rate_per_second`, which is null when the window has only one sample.

    The increase between the first and last sample is extrapolated to the window boundaries. A boundary
    at least 1.1 average sample intervals away implies that the series starts or ends inside the window,
    so only half an interval is added. The counter is never extrapolated back below zero.
    """

    def extrapolation_sql(distance: str) -> str:
        return f"if(({distance}) / {SECOND}D >= 1.1D * gap, gap / 2, ({distance}) / {SECOND}D)"

    increases = with_columns(
        summaries,
        increase="last_value - first_value + lost",
        span=f"nullif((last_at - first_at) / {SECOND}D, 0)",
    )
    extrapolated = with_columns(
        with_columns(increases, gap="try_divide(span, samples - 1)"),
        head=extrapolation_sql(f"first_at - eval_at + {LOOKBACK}"),
        tail=extrapolation_sql("eval_at - last_at"),
        since_zero="if(increase > 0 AND first_value >= 0, span * first_value / increase, NULL)",
    )
    rate_expr = f"increase * (span + least(head, since_zero) + tail) / span / {LOOKBACK / SECOND}D"
    return with_columns(extrapolated, rate_per_second=rate_expr)
