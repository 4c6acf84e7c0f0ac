"""Derive resource costs, restarts and correlated load from CPU counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import floor_div
from gaugeworks.functions.times import DAY, MINUTE, SECOND, from_micros, period_index
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.correlation import find_correlated_edges
from gaugeworks.operators.joins import salted_join
from gaugeworks.operators.ordered import with_lag
from gaugeworks.operators.ranking import top_per_key
from gaugeworks.operators.spans import consecutive_runs
from gaugeworks.plans.metrics.lookback import Grid
from gaugeworks.plans.metrics.samples import (
    CONTAINER,
    CPU_METRIC,
    MEMORY_METRIC,
    group_by_minute,
    with_counter_resets,
    with_previous_point,
    read_samples,
    filter_usage_samples,
)
from gaugeworks.plans.metrics.usage import compute_memory_usage
from gaugeworks.registry import job
from gaugeworks.workspace import materialize


def cpu_usage_per_minute(samples: DataFrame) -> DataFrame:
    """Compute counter resets (`drops`), `cpu_seconds` and `elapsed_seconds` per CPU series and clock `minute`.

    Each sample contributes its delta from the previous sample, however old, or its full value after a reset.
    `cpu_seconds` is null for a minute that contains only the first sample of the series.
    """
    minutes = with_previous_point(
        with_counter_resets(
            group_by_minute(filter_usage_samples(samples, CPU_METRIC))
        ).drop("points")
    )
    counter_increase = "closing.value - since.value + aggregate(drops, 0D, (total, drop) -> total + drop.lost)"
    return with_columns(
        with_columns(minutes, since="nvl(before, opening)"),
        cpu_seconds=f"if(closing.at > since.at, {counter_increase}, NULL)",
        elapsed_seconds=f"(closing.at - since.at) / {SECOND}D",
    )


def usage_by_name(samples: DataFrame) -> DataFrame:
    """Compute CPU seconds, share of total CPU, and mean and peak memory over whole minutes per container name."""
    cpu = cpu_usage_per_minute(samples).select("container_name", "cpu_seconds")
    memory = compute_memory_usage(samples, Grid.whole_minutes(samples)).drop("eval_ts")
    # Include names that have no usage because all their memory samples fall after the last whole minute.
    names = filter_usage_samples(samples, MEMORY_METRIC).select("container_name")
    totals = materialize(
        cpu.unionByName(memory, allowMissingColumns=True)
        .unionByName(names, allowMissingColumns=True)
        .groupBy("container_name")
        .agg(
            *exprs("nvl(sum(cpu_seconds), 0) AS cpu_seconds"),
            *exprs(
                "avg(rss_bytes) AS mean_rss_bytes", "max(rss_bytes) AS peak_rss_bytes"
            ),
        )
    )
    share = try_divide("cpu_seconds", totals.selectExpr("sum(cpu_seconds)").scalar())
    return totals.select(
        "container_name",
        "cpu_seconds",
        share.alias("cpu_share"),
        "mean_rss_bytes",
        "peak_rss_bytes",
    )


@job
def container_usage_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare services by resource usage: CPU seconds, share of total CPU, and mean and peak memory."""
    return usage_by_name(read_samples(spark, data_dir))


def top_names_by_cpu(
    samples: DataFrame, period_minutes: int = 5, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` container names by CPU seconds in each clock-aligned period, breaking near ties by name."""
    period = from_micros(
        f"{floor_div('minute', period_minutes)} * {period_minutes * MINUTE}"
    )
    usage = (
        cpu_usage_per_minute(samples)
        .groupBy(*exprs(f"{period} AS period_start", "container_name"))
        .agg(*exprs("sum(cpu_seconds) AS cpu_seconds"))
        .filter("cpu_seconds IS NOT NULL")
    )
    ranked = top_per_key(
        usage,
        ["period_start"],
        ["round(cpu_seconds, 6) DESC", "container_name"],
        top_n,
        "cpu_rank",
    )
    return ranked.select("period_start", "cpu_rank", "container_name", "cpu_seconds")


@job
def top_cpu_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five container names that used the most CPU in each five-minute period."""
    return top_names_by_cpu(read_samples(spark, data_dir))


def detect_restarts(samples: DataFrame) -> DataFrame:
    """Return one row per container and timestamp at which any of its CPU counters reset."""
    series_resets = cpu_usage_per_minute(samples).selectExpr(
        *CONTAINER, "explode(drops.to_at) AS at"
    )
    container_resets = materialize(
        series_resets.groupBy(*CONTAINER, "at").agg(
            *exprs("count(*) AS series_dropped")
        )
    )
    return with_lag(container_resets, CONTAINER, ["at"], ["at"]).selectExpr(
        *CONTAINER,
        f"{from_micros('at')} AS reset_ts",
        "series_dropped",
        f"(at - previous_at) / {SECOND}D AS seconds_since_previous",
    )


@job
def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect container restarts from CPU counter resets and report the time between restarts."""
    return detect_restarts(read_samples(spark, data_dir))


def find_high_cpu_runs(samples: DataFrame, margin: float = 1e-6) -> DataFrame:
    """Find runs of consecutive minutes where a container's CPU usage exceeds its mean by more than `margin`."""
    memory = filter_usage_samples(samples, MEMORY_METRIC).selectExpr(
        *CONTAINER,
        f"{period_index('ts', MINUTE)} AS minute",
        "sample_value AS rss_bytes",
    )
    usage_per_minute = materialize(
        cpu_usage_per_minute(samples)
        .unionByName(memory, allowMissingColumns=True)
        .groupBy(*CONTAINER, "minute")
        .agg(
            *exprs(
                "sum(cpu_seconds) AS cpu_seconds", "max(rss_bytes) AS peak_rss_bytes"
            )
        )
        .filter("cpu_seconds IS NOT NULL")
    )
    means = usage_per_minute.groupBy(*CONTAINER).agg(*exprs("avg(cpu_seconds) AS mean"))
    usage_with_mean = salted_join(
        usage_per_minute, means, CONTAINER, f"minute div {DAY // MINUTE}"
    )
    high_cpu_minutes = usage_with_mean.filter(f"cpu_seconds - mean > {margin}D")
    runs = consecutive_runs(
        high_cpu_minutes,
        CONTAINER,
        "minute",
        {"cpu_seconds": "sum", "peak_rss_bytes": "max"},
    )
    start = from_micros(f"span_start * {MINUTE}")
    end = from_micros(f"(span_end + 1) * {MINUTE}")
    return runs.selectExpr(
        *CONTAINER,
        f"{start} AS start_ts",
        f"{end} AS end_ts",
        "cpu_seconds",
        "peak_rss_bytes",
    )


@job
def container_run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect job runs from each container's CPU usage and report their time range, CPU seconds and peak memory."""
    return find_high_cpu_runs(read_samples(spark, data_dir))


def find_correlated_groups(
    samples: DataFrame, min_correlation: float = 0.9, min_minutes: int = 10
) -> DataFrame:
    """Return each container name with its group's name (the member that sorts first) and size.

    Two names share an edge if their per-minute CPU usage is correlated on any host. Groups are the
    connected components of that graph.
    """
    usage = materialize(
        cpu_usage_per_minute(samples)
        .groupBy(*exprs("host", "container_name AS name", "minute AS tick"))
        .agg(*exprs("round(sum(cpu_seconds), 6) AS value"))
    )
    components = connected_components(
        find_correlated_edges(
            usage.filter("value IS NOT NULL"), "host", min_correlation, min_minutes
        )
    )
    nodes = usage.selectExpr("name AS node").distinct().join(components, "node", "left")
    group_sizes = components.groupBy(*exprs("root AS group_name")).agg(
        *exprs("count(*) AS others")
    )
    members = nodes.selectExpr(
        "node AS container_name", "nvl(root, node) AS group_name"
    )
    return salted_join(
        members, group_sizes, ["group_name"], "container_name", "left"
    ).selectExpr("container_name", "group_name", "nvl(others, 0) + 1 AS group_size")


@job
def co_moving_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group container names with correlated CPU usage to identify coupled services."""
    return find_correlated_groups(read_samples(spark, data_dir))
