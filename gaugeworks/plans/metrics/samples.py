"""Read, filter and deduplicate metric samples.

A series is one combination of the five labels, compared with null-safe equality. It has one value per
timestamp, but the input may contain duplicate rows.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeworks.functions import exprs, quoted, with_columns
from gaugeworks.functions.numbers import ceil_div, floor_div, is_finite
from gaugeworks.functions.times import EPOCH, MINUTE, timestamp_literal, to_micros
from gaugeworks.operators.ordered import with_lag
from gaugeworks.sources.inputs import read_table
from gaugeworks.workspace import materialize

# The metric names of the CPU counter, in seconds, and of the resident memory gauge, in bytes.
CPU_METRIC = "container_cpu_usage_seconds_total"
MEMORY_METRIC = "container_memory_rss"

SERIES = ("container_name", "metric", "host", "cgroup", "cpu")
CONTAINER = ("container_name", "host", "cgroup")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all scraped metric samples."""
    return read_table(spark, data_dir, "metric_samples")


def get_time_range(samples: DataFrame) -> tuple[datetime, datetime]:
    """Return the minimum and maximum timestamps in the table.

    With more than two files, the first and last by name are read to get initial bounds. Parquet statistics
    then prune every row group between those bounds, which is all the rest if the table was written in order.
    """
    timestamps = samples.select("ts")
    files = sorted(samples.inputFiles())
    if len(files) > 2:
        # DataFrames not read directly from files have no `_metadata` and fall back to a full scan.
        with suppress(AnalysisException):
            boundary_samples = samples.filter(
                col("_metadata.file_path").isin(files[0], files[-1])
            )
            low, high = boundary_samples.selectExpr("min(ts)", "max(ts)").first()
            if low is not None:
                timestamps = timestamps.filter(
                    f"ts <= {timestamp_literal(low)} OR ts >= {timestamp_literal(high)}"
                )
    min_ts, max_ts = timestamps.selectExpr("min(ts)", "max(ts)").first()
    return min_ts or EPOCH, max_ts or EPOCH


def matches_selector(metric: str, name_pattern: str) -> str:
    """Return a SQL predicate for `metric` and a full regex match on the container name, treating null as empty."""
    anchored_pattern = rf"(?s)\A(?:{name_pattern})\z"
    return f"(metric = {quoted(metric)} AND nvl(container_name, '') RLIKE {quoted(anchored_pattern)})"


def filter_named_containers(samples: DataFrame) -> DataFrame:
    """Keep samples from named containers. System cgroups have a null or empty name."""
    return samples.filter("container_name != ''")


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Keep samples whose value is neither NaN nor infinite."""
    return samples.filter(is_finite("sample_value"))


def filter_usage_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Keep finite samples of the given metrics from named containers."""
    return filter_finite_samples(
        filter_named_containers(samples.filter(samples["metric"].isin(*metrics)))
    )


def group_by_minute(
    samples: DataFrame,
    ends_inclusive: bool = False,
    labels: Sequence[str] = SERIES,
    times_only: bool = False,
) -> DataFrame:
    """Collect the distinct samples per series and `minute` into `points`, a sorted array of (`at`, `value`) structs.

    Partial aggregation removes duplicates before the shuffle, and the long labels are shuffled once
    per minute instead of once per sample. `at` is in microseconds. A sample on a minute boundary belongs
    to the minute starting there, or to the previous one with `ends_inclusive`. With fewer `labels`, series
    share a row and the omitted labels become fields of each point. With `times_only`, points contain
    only `at`, and `labels` can be any columns.
    """
    minute_expr = (
        f"{ceil_div('at', MINUTE)} - 1" if ends_inclusive else floor_div("at", MINUTE)
    )
    point_fields = (
        "at"
        if times_only
        else ", ".join(
            ("at", "value", *(label for label in SERIES if label not in labels))
        )
    )
    return (
        with_columns(samples, at=to_micros("ts"), value="sample_value")
        .groupBy(*exprs(f"{minute_expr} AS minute"), *labels)
        .agg(*exprs(f"sort_array(collect_set(struct({point_fields}))) AS points"))
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Return one row per distinct sample, with its series labels, `minute`, `at` and `value`."""
    return group_by_minute(samples).selectExpr(*SERIES, "minute", "inline(points)")


def with_counter_resets(minutes: DataFrame) -> DataFrame:
    """Add the first point (`opening`), last point (`closing`) and counter resets (`drops`) to `group_by_minute` rows.

    A reset is a decrease between consecutive points, recorded as `from_at`, `to_at` and the pre-reset value `lost`.
    """
    resets_expr = f"transform(points, (point, i) -> {_counter_reset_sql('get(points, i - 1)', 'point')})"
    return with_columns(
        minutes,
        opening="points[0]",
        closing="element_at(points, -1)",
        drops=f"array_compact({resets_expr})",
    )


def with_previous_point(minutes: DataFrame, period_col: str | None = None) -> DataFrame:
    """Add the series' previous point (`before`) and any counter reset since then to `with_counter_resets` rows.

    If given, `period_col` partitions each series into short periods and the lag is computed within each.
    Otherwise the lag spans the series' full history, which is processed in slices.
    """
    if period_col:
        window = f"PARTITION BY {', '.join(SERIES)}, {period_col} ORDER BY minute"
        lagged = with_columns(minutes, before=f"lag(closing) OVER ({window})")
    else:
        lagged = with_lag(materialize(minutes), SERIES, ["minute"], ["closing"])
        lagged = lagged.withColumnRenamed("previous_closing", "before")
    with_boundary_reset = (
        f"array_prepend(drops, {_counter_reset_sql('before', 'opening')})"
    )
    return with_columns(
        lagged, drops=f"if(opening.value < before.value, {with_boundary_reset}, drops)"
    )


def _counter_reset_sql(previous: str, current: str) -> str:
    reset_struct = f"struct({previous}.at AS from_at, {current}.at AS to_at, {previous}.value AS lost)"
    return f"if({current}.value < {previous}.value, {reset_struct}, NULL)"
