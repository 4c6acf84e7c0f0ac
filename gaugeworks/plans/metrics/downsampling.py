"""Downsample raw metrics for long-term storage."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs
from gaugeworks.functions.numbers import floor_div
from gaugeworks.functions.times import MINUTE, from_micros
from gaugeworks.operators.joins import lookup_join
from gaugeworks.plans.metrics.samples import (
    SERIES,
    deduplicate_samples,
    filter_finite_samples,
    read_samples,
)
from gaugeworks.registry import job
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import Workspace


def downsample(samples: DataFrame, period_minutes: int = 5) -> DataFrame:
    """Compute the count, min, max, mean and latest value per series and clock-aligned period.

    Counters are aggregated as raw values.
    """
    aggregations = {
        "samples": "count(*)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
        "latest_value": "max_by(value, at)",
    }
    return (
        deduplicate_samples(filter_finite_samples(samples))
        .groupBy(*SERIES, *exprs(f"{floor_div('minute', period_minutes)} AS period"))
        .agg(
            *exprs(
                *(
                    f"{expression} AS {name}"
                    for name, expression in aggregations.items()
                )
            )
        )
        .selectExpr(
            *SERIES,
            f"{from_micros(f'period * {period_minutes * MINUTE}')} AS period_start",
            *aggregations,
        )
    )


def _replace_periods(stored: DataFrame, new: DataFrame) -> DataFrame:
    new_periods = new.selectExpr("period_start", "true AS replaced").distinct()
    flagged = lookup_join(
        stored, new_periods, ["period_start"], f"struct({', '.join(SERIES)})", "left"
    )
    return new.unionByName(flagged.filter("replaced IS NULL").drop("replaced"))


@job
def metric_downsample(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store five-minute summaries of every series, partitioned by date.

    A rerun replaces the periods that it has samples for and keeps those whose samples have expired.
    """
    workspace = workspace or Workspace.scratch(spark)
    summaries = downsample(read_samples(spark, data_dir))
    stored = VersionedTable(
        workspace, "metric_summaries", summaries.schema.toDDL(), "date(period_start)"
    )
    stored.merge(summaries, _replace_periods)
    return stored.read()
