"""Resident memory analysis: alerting, leak detection and limit sizing."""

import math

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import safe_corr, floor_div, is_non_constant
from gaugeworks.functions.times import (
    EPOCH,
    HOUR,
    MINUTE,
    SECOND,
    from_micros,
    duration_to_micros,
    period_index,
)
from gaugeworks.operators.ranking import histogram_percentiles
from gaugeworks.operators.spans import consecutive_runs
from gaugeworks.plans.metrics.lookback import Grid
from gaugeworks.plans.metrics.samples import (
    CONTAINER,
    MEMORY_METRIC,
    group_by_minute,
    deduplicate_samples,
    read_samples,
    get_time_range,
    filter_usage_samples,
)
from gaugeworks.plans.metrics.usage import compute_memory_usage
from gaugeworks.registry import job
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import Workspace

# Ratio between consecutive histogram bucket bounds, which keeps a bucket's midpoint within 1 percent
# of every value in it. Zero has a dedicated bucket, below that of the smallest positive number.
BUCKET_GROWTH = 1.02
_ZERO_BUCKET = -100_000


def find_limit_breaches(
    samples: DataFrame, limit_bytes: int = 2**30, hold_minutes: int = 5
) -> DataFrame:
    """Find runs of consecutive minutes where a container name's memory exceeded the limit for at least `hold_minutes`."""
    over_limit = compute_memory_usage(samples, Grid.whole_minutes(samples)).filter(
        f"rss_bytes > {limit_bytes}"
    )
    minutes = with_columns(over_limit, minute=period_index("eval_ts", MINUTE))
    runs = consecutive_runs(minutes, ["container_name"], "minute", {"rss_bytes": "max"})
    return runs.filter(f"span_end - span_start >= {hold_minutes}").selectExpr(
        "container_name",
        f"{from_micros(f'span_start * {MINUTE}')} AS pending_ts",
        f"{from_micros(f'(span_start + {hold_minutes}) * {MINUTE}')} AS firing_ts",
        f"{from_micros(f'span_end * {MINUTE}')} AS last_ts",
        "rss_bytes AS peak_rss_bytes",
    )


@job
def memory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an alert rule: find container names whose memory stayed above 1 GiB for five minutes."""
    return find_limit_breaches(read_samples(spark, data_dir))


def growth_trends(samples: DataFrame, min_timestamps: int = 12) -> DataFrame:
    """Fit the least-squares slope of memory over time for containers with at least `min_timestamps` distinct times."""
    # Measure time from the first sample instead of the Unix epoch to preserve sub-second precision.
    origin = duration_to_micros(get_time_range(samples)[0] - EPOCH)
    # Group a container's series together so that the same pass can count its distinct timestamps.
    minutes = group_by_minute(
        filter_usage_samples(samples, MEMORY_METRIC), labels=CONTAINER
    )
    points = with_columns(minutes, times="size(array_distinct(points.at))").selectExpr(
        *CONTAINER, "times", "posexplode(points) AS (place, point)"
    )
    return (
        with_columns(
            points, value="point.value", elapsed=f"(point.at - ({origin}L)) / {SECOND}D"
        )
        .groupBy(*CONTAINER)
        .agg(
            *exprs(
                "sum(times) FILTER (WHERE place = 0) AS times",
                "count(*) AS samples",
                f"if({is_non_constant('value')}, regr_slope(value, elapsed), 0) AS bytes_per_second",
                f"pow({safe_corr('value', 'elapsed')}, 2) AS r_squared",
            )
        )
        .filter(f"times >= {min_timestamps}")
        .drop("times")
    )


@job
def memory_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect memory leaks by fitting a linear trend to each container's resident memory."""
    return growth_trends(read_samples(spark, data_dir))


def build_hourly_histograms(samples: DataFrame) -> DataFrame:
    """Build a map from logarithmic bucket to sample count for each container name and hour.

    Histograms merge by adding counts, preserving the relative error bound (Masson et al., "DDSketch", 2019).
    """
    bucket_expr = f"if(value = 0, {_ZERO_BUCKET}, int(floor(ln(value) / {math.log(BUCKET_GROWTH)}D))) AS bucket"
    return (
        deduplicate_samples(
            filter_usage_samples(samples, MEMORY_METRIC).filter("sample_value >= 0")
        )
        .groupBy(
            *exprs("container_name", f"{floor_div('minute', 60)} AS hour", bucket_expr)
        )
        .count()
        .groupBy(
            *exprs("container_name", f"{from_micros(f'hour * {HOUR}')} AS hour_start")
        )
        .agg(*exprs("map_from_entries(collect_list(struct(bucket, count))) AS buckets"))
    )


def estimate_percentiles(histograms: DataFrame) -> DataFrame:
    """Merge any set of hourly histograms into an exact sample count and estimated p50, p95 and p99 per container name."""
    merged = (
        histograms.selectExpr("container_name", "explode(buckets) AS (bucket, samples)")
        .groupBy("container_name", "bucket")
        .agg(*exprs("sum(samples) AS samples"))
    )
    midpoints = with_columns(
        merged,
        middle=f"if(bucket = {_ZERO_BUCKET}, 0, pow({BUCKET_GROWTH}D, bucket + 0.5D))",
    )
    percentiles = {"p50_bytes": 50, "p95_bytes": 95, "p99_bytes": 99}
    return histogram_percentiles(
        midpoints,
        "container_name",
        "middle",
        "samples",
        percentiles,
        ["sum(samples) AS samples"],
    )


@job
def approx_memory_percentiles(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate percentiles for sizing memory limits from stored hourly histograms that merge without rereading samples."""
    workspace = workspace or Workspace.scratch(spark)
    schema = "container_name STRING, hour_start TIMESTAMP_NTZ, buckets MAP<INT, BIGINT>"
    table = VersionedTable(
        workspace, "memory_summaries", schema, partition_by="date(hour_start)"
    )
    table.upsert(
        build_hourly_histograms(read_samples(spark, data_dir)),
        ["container_name", "hour_start"],
    )
    return estimate_percentiles(table.read())
