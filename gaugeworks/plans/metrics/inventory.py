"""Report on monitored series, containers and scrape reliability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.times import HOUR, MINUTE, SECOND, period_start, to_micros
from gaugeworks.operators.ordered import Running, with_lag, with_running_aggregates
from gaugeworks.plans.metrics.lookback import LOOKBACK
from gaugeworks.plans.metrics.samples import (
    CONTAINER,
    CPU_METRIC,
    MEMORY_METRIC,
    SERIES,
    matches_selector,
    filter_named_containers,
    read_samples,
)
from gaugeworks.registry import job
from gaugeworks.workspace import materialize

# Container CPU, container memory, and the memory of system groups and node agents.
SELECTORS = ((CPU_METRIC, ".+"), (MEMORY_METRIC, ".+"), (MEMORY_METRIC, "(node.*)?"))


def select_series(
    samples: DataFrame, selectors: Sequence[tuple[str, str]] = SELECTORS
) -> DataFrame:
    """Return the series matching each (metric, name pattern) selector, with their first and last timestamps.

    Selectors are numbered from 1. Samples are aggregated first, so patterns run once per series rather than per row.
    """
    series = (
        samples.filter(samples["metric"].isin([metric for metric, _ in selectors]))
        .selectExpr(*SERIES, "ts", f"{period_start('ts', 5 * MINUTE)} AS period")
        .groupBy("period", *SERIES)
        .agg(*exprs("collect_set(ts) AS times"))
        .groupBy(*SERIES)
        .agg(
            *exprs("sum(size(times)) AS samples"),
            *exprs(
                "min(array_min(times)) AS first_ts", "max(array_max(times)) AS last_ts"
            ),
        )
    )
    matches = ", ".join(
        f"if({matches_selector(*selector)}, {number}, NULL)"
        for number, selector in enumerate(selectors, start=1)
    )
    return series.selectExpr(
        f"explode(array_compact(array({matches}))) AS selector_no", "*"
    )


@job
def metric_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select series by metric and container name pattern, and list the matches for each selector."""
    return select_series(read_samples(spark, data_dir))


def missed_scrapes(samples: DataFrame, interval: int = 5 * SECOND) -> DataFrame:
    """Find gaps of at least 1.5 scrape intervals between consecutive scrapes of a host.

    No such gap fits inside a period of that length, so only each period's first and last timestamps are compared.
    """
    min_gap = interval * 3 // 2
    periods = materialize(
        samples.selectExpr("host", "ts", f"{period_start('ts', min_gap)} AS period")
        .groupBy("host", "period")
        .agg(*exprs("min(ts) AS gap_end", "max(ts) AS last_ts"))
    )
    lagged = with_columns(
        with_lag(periods, ["host"], ["period"], ["last_ts"]),
        gap_start="previous_last_ts",
    )
    gaps = with_columns(
        lagged, gap=f"{to_micros('gap_end')} - {to_micros('gap_start')}"
    ).filter(f"gap >= {min_gap}")
    return gaps.selectExpr(
        "host",
        "gap_start",
        "gap_end",
        f"(gap + {interval // 2}) div {interval} - 1 AS missed_scrapes",
        f"gap > {LOOKBACK} AS beyond_lookback",
    )


@job
def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missed scrapes of every monitored host."""
    return missed_scrapes(read_samples(spark, data_dir))


def peak_concurrency(samples: DataFrame) -> DataFrame:
    """Return each host's peak number of concurrent containers and when it was first reached.

    A container is active from its first to its last sample, inclusive.
    """
    lifetimes = (
        filter_named_containers(samples)
        .groupBy(*CONTAINER)
        .agg(*exprs("min(ts) AS first_ts", "max(ts) AS last_ts"))
    )
    events = materialize(
        lifetimes.selectExpr(
            "host", "stack(2, first_ts, 1, 0, last_ts, 0, 1) AS (ts, started, ended)"
        )
        .groupBy("host", "ts")
        .agg(*exprs("sum(started) AS started", "sum(ended) AS ended"))
    )
    running_totals = with_running_aggregates(
        events, ["host"], ["ts"], {"running": Running.total("started - ended")}
    )
    return (
        running_totals.groupBy("host")
        .agg(
            *exprs(
                "sum(started) AS containers",
                "min(struct(-nvl(running, 0) - started AS negated, ts)) AS peak",
            )
        )
        .selectExpr(
            "host", "containers", "-peak.negated AS peak_alive", "peak.ts AS peak_ts"
        )
    )


@job
def container_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak container concurrency per host for capacity planning."""
    return peak_concurrency(read_samples(spark, data_dir))


def estimate_cardinalities(samples: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct series and container names per metric and hour, plus per-metric totals with a null hour.

    The totals merge the hourly HyperLogLog sketches. At 14 bits the standard error is under 1 percent.
    """
    # xxhash64 skips nulls, so include explicit null flags for the nullable labels.
    series_hash = "xxhash64(container_name IS NULL, container_name, host, cgroup, cpu IS NULL, cpu)"
    hourly_sketches = (
        samples.selectExpr(
            "*", f"{series_hash} AS series", f"{period_start('ts', HOUR)} AS hour_start"
        )
        .groupBy("metric", "hour_start")
        .agg(
            *exprs(
                "count(*) AS sample_rows",
                f"hll_sketch_agg(series, {precision_bits}) AS series",
                f"hll_sketch_agg(nullif(container_name, ''), {precision_bits}) AS names",
            )
        )
    )
    return hourly_sketches.groupingSets(
        [["metric", "hour_start"], ["metric"]], "metric", "hour_start"
    ).agg(
        *exprs(
            "sum(sample_rows) AS sample_rows",
            "hll_sketch_estimate(hll_union_agg(series)) AS series_estimate",
            "hll_sketch_estimate(hll_union_agg(names)) AS names_estimate",
        )
    )


@job
def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct series and container names each metric has, per hour and overall."""
    return estimate_cardinalities(read_samples(spark, data_dir))
