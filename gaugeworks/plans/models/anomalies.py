"""Detect containers whose resource usage deviates from their service's baseline."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import clamp
from gaugeworks.functions.times import MINUTE, from_micros
from gaugeworks.operators.joins import lookup_join
from gaugeworks.plans.metrics.cpu import cpu_usage_per_minute
from gaugeworks.plans.metrics.samples import (
    CONTAINER,
    MEMORY_METRIC,
    group_by_minute,
    read_samples,
    filter_usage_samples,
)
from gaugeworks.registry import job
from gaugeworks.sources.versioned import store_table
from gaugeworks.workspace import Workspace, materialize

# A bivariate normal observation exceeds this Mahalanobis distance with probability 0.001.
ANOMALY_THRESHOLD = 3.72
# Features are log-transformed. A minimum standard deviation avoids flagging tiny changes in a stable service.
_LOG_FEATURES = {"cpu": "log1p(abs(cpu_percent))", "memory": "log1p(abs(rss_bytes))"}
_MIN_STDDEV = 0.02


def aggregate_usage_by_minute(samples: DataFrame) -> DataFrame:
    """Return `cpu_percent` and the last `rss_bytes` per container and clock minute; one of them may be null."""
    cpu = cpu_usage_per_minute(samples).selectExpr(
        *CONTAINER, "minute", "100 * try_divide(cpu_seconds, elapsed_seconds) AS cpu"
    )
    memory = group_by_minute(filter_usage_samples(samples, MEMORY_METRIC)).selectExpr(
        *CONTAINER, "minute", "element_at(points, -1).value AS rss"
    )
    return (
        cpu.unionByName(memory, allowMissingColumns=True)
        .groupBy(
            *CONTAINER, *exprs(f"{from_micros(f'minute * {MINUTE}')} AS minute_start")
        )
        .agg(*exprs("sum(cpu) AS cpu_percent", "sum(rss) AS rss_bytes"))
        .dropna("all", subset=["cpu_percent", "rss_bytes"])
    )


def service_norms(usage: DataFrame) -> DataFrame:
    """Fit a baseline per service (container name): the mean, standard deviation and correlation of log CPU and memory.

    Baselines are fitted twice, the second time excluding minutes flagged as anomalous, so that an
    incident cannot mask itself by inflating the variance.
    """
    initial_scores = score_anomalies(usage, materialize(_compute_baselines(usage)))
    return _compute_baselines(initial_scores.filter("NOT is_unusual"))


def _compute_baselines(usage: DataFrame) -> DataFrame:
    stddevs = {
        feature: f"hypot(stddev_pop({expr}), {_MIN_STDDEV}D)"
        for feature, expr in _LOG_FEATURES.items()
    }
    correlation = f"nvl(covar_pop({', '.join(_LOG_FEATURES.values())}) / {' / '.join(stddevs.values())}, 0)"
    return usage.groupBy("container_name").agg(
        *exprs(
            *(
                f"avg({expr}) AS {feature}_mean"
                for feature, expr in _LOG_FEATURES.items()
            ),
            *(f"{stddev} AS {feature}_spread" for feature, stddev in stddevs.items()),
            f"{clamp(correlation, -0.99, 0.99)} AS correlation",
        )
    )


def score_anomalies(usage: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `anomaly_score`, each minute's Mahalanobis distance from its service's baseline, and `is_unusual`.

    `cpu_deviations` and `memory_deviations` are the signed z-scores of the two features. A minute with
    only one feature is scored by its absolute z-score.
    """
    z_scores = {
        f"{feature}_deviations": f"({expr} - {feature}_mean) / {feature}_spread"
        for feature, expr in _LOG_FEATURES.items()
    }
    residual = "(memory_deviations - correlation * cpu_deviations) / sqrt(1 - correlation * correlation)"
    score = f"coalesce(hypot(cpu_deviations, {residual}), abs(cpu_deviations), abs(memory_deviations), 0)"
    return (
        with_columns(
            lookup_join(usage, baselines, ["container_name"], "minute_start", "left"),
            **z_scores,
        )
        .selectExpr(*usage.columns, *z_scores, f"{score} AS anomaly_score")
        .selectExpr("*", f"anomaly_score > {ANOMALY_THRESHOLD} AS is_unusual")
    )


@job
def container_anomaly_scores(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit a joint CPU and memory baseline per service and compute an anomaly score per container and minute.

    The baselines are stored as `service_norms` so that `score_anomalies` can apply them to later data.
    """
    usage = materialize(aggregate_usage_by_minute(read_samples(spark, data_dir)))
    return score_anomalies(
        usage,
        store_table(
            service_norms(usage), workspace or Workspace.scratch(spark), "service_norms"
        ),
    )
