"""Instant and range queries for CPU and memory usage per container name."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs
from gaugeworks.functions.times import from_micros
from gaugeworks.plans.metrics.lookback import (
    EVAL_TS,
    EvaluationTimes,
    Grid,
    latest_samples,
    lookback_summaries,
)
from gaugeworks.plans.metrics.samples import (
    CPU_METRIC,
    MEMORY_METRIC,
    SERIES,
    filter_finite_samples,
    read_samples,
    get_time_range,
    filter_usage_samples,
)
from gaugeworks.registry import job


def compute_cpu_usage(samples: DataFrame, eval_times: EvaluationTimes) -> DataFrame:
    """Compute `cpu_percent` per container name and `eval_ts` as 100 times the sum of its CPU counter rates."""
    return (
        lookback_summaries(filter_usage_samples(samples, CPU_METRIC), eval_times)
        .groupBy("container_name", "eval_at")
        .agg(*exprs("100 * sum(rate_per_second) AS cpu_percent"))
        .filter("cpu_percent IS NOT NULL")
        .selectExpr("container_name", EVAL_TS, "cpu_percent")
    )


def compute_memory_usage(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute `rss_bytes` per container name and `eval_ts` as the sum of each series' latest resident memory."""
    return (
        latest_samples(filter_usage_samples(samples, MEMORY_METRIC), grid)
        .groupBy("container_name", "eval_at")
        .agg(*exprs("sum(last_value) AS rss_bytes"))
        .selectExpr("container_name", EVAL_TS, "rss_bytes")
    )


@job
def cpu_usage_instant(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Return CPU percent per container name at the given time, by default the latest sample timestamp."""
    samples = read_samples(spark, data_dir)
    return compute_cpu_usage(samples, Grid.instant(at or get_time_range(samples)[1]))


@job
def cpu_usage_range(
    spark: SparkSession, data_dir: str, grid: Grid | None = None
) -> DataFrame:
    """Return CPU percent per container name at each grid time, by default every minute boundary."""
    samples = read_samples(spark, data_dir)
    return compute_cpu_usage(samples, grid or Grid.whole_minutes(samples))


@job
def memory_usage_instant(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Return resident memory per container name at the given time, by default the latest sample timestamp."""
    samples = read_samples(spark, data_dir)
    return compute_memory_usage(samples, Grid.instant(at or get_time_range(samples)[1]))


@job
def memory_usage_range(
    spark: SparkSession, data_dir: str, grid: Grid | None = None
) -> DataFrame:
    """Return resident memory per container name at each grid time, by default every minute boundary."""
    samples = read_samples(spark, data_dir)
    return compute_memory_usage(samples, grid or Grid.whole_minutes(samples))


@job
def metric_asof_grid(
    spark: SparkSession, data_dir: str, grid: Grid | None = None
) -> DataFrame:
    """Align every series to a time grid by taking its latest finite sample of the past five minutes."""
    samples = read_samples(spark, data_dir)
    latest = latest_samples(
        filter_finite_samples(samples), grid or Grid.whole_minutes(samples)
    )
    return latest.selectExpr(
        *SERIES,
        EVAL_TS,
        f"{from_micros('last_at')} AS sample_ts",
        "last_value AS sample_value",
    )


@job
def counter_rate(
    spark: SparkSession, data_dir: str, grid: Grid | None = None
) -> DataFrame:
    """Compute the per-second rate of every `_total` series over the past five minutes, adjusted for counter resets."""
    samples = read_samples(spark, data_dir)
    counters = filter_finite_samples(samples.filter("endswith(metric, '_total')"))
    rates = lookback_summaries(counters, grid or Grid.whole_minutes(samples))
    return rates.filter("rate_per_second IS NOT NULL").selectExpr(
        *SERIES, EVAL_TS, "rate_per_second"
    )
