"""Streaming jobs for container metrics.

A late sample can change results of any age, so samples are stored in Parquet tables partitioned by
hour rather than in operator state. Each micro-batch reads only the affected partitions, filters
them to its own containers, and writes only the changed rows.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import ceil_div
from gaugeworks.functions.times import (
    HOUR,
    MINUTE,
    from_micros,
    period_index,
    period_start,
    to_micros,
)
from gaugeworks.operators.spans import merge_spans
from gaugeworks.plans.metrics.lookback import LOOKBACK, ExplicitEvaluationTimes
from gaugeworks.plans.metrics.samples import (
    CONTAINER,
    CPU_METRIC,
    MEMORY_METRIC,
    group_by_minute,
    filter_named_containers,
    filter_usage_samples,
)
from gaugeworks.plans.metrics.usage import compute_cpu_usage
from gaugeworks.registry import job
from gaugeworks.schemas import TABLE_SCHEMAS
from gaugeworks.sources.inputs import stream_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.streaming.runner import process_available_batches
from gaugeworks.workspace import Workspace, materialize

_CONTAINER_SCHEMA = ", ".join(f"{label} STRING" for label in CONTAINER)


def _open_hourly_table(
    workspace: Workspace, name: str, schema_ddl: str, time: str = "ts", writers: int = 8
) -> VersionedTable:
    return VersionedTable(
        workspace,
        name,
        schema_ddl,
        partition_by=period_index(time, HOUR),
        writers=writers,
    )


def track_sessions(
    samples: DataFrame, workspace: Workspace, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Update and return `container_sessions`. A late sample may extend a session or merge two."""
    history = _open_hourly_table(
        workspace, "container_scrapes", f"{_CONTAINER_SCHEMA}, ts TIMESTAMP_NTZ"
    )
    schema_ddl = f"{_CONTAINER_SCHEMA}, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, scrapes BIGINT"
    sessions_table = VersionedTable(workspace, "container_sessions", schema_ddl)

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        new_scrapes = materialize(
            batch.distinct().join(
                history.read_partitions_of(batch, batch.columns), batch.columns, "anti"
            )
        )
        partial_sessions = (
            new_scrapes.selectExpr("*", f"{period_start('ts', max_gap)} AS period")
            .groupBy(*CONTAINER, "period")
            .agg(
                *exprs(
                    "min(ts) AS first_ts", "max(ts) AS last_ts", "count(*) AS scrapes"
                )
            )
        )
        existing_sessions = sessions_table.read_partitions_of(new_scrapes, CONTAINER)
        merged_sessions = _merge_sessions(
            existing_sessions.unionByName(partial_sessions.drop("period")), max_gap
        )
        sessions_table.upsert(
            merged_sessions,
            [*CONTAINER, "first_ts"],
            batch_id,
            replacing=existing_sessions,
        )
        history.append(new_scrapes, batch_id)

    process_available_batches(
        filter_named_containers(samples).select(*CONTAINER, "ts"),
        workspace,
        "container_sessions",
        upsert_sessions,
    )
    return sessions_table.read()


def _merge_sessions(sessions: DataFrame, max_gap: int) -> DataFrame:
    spans = with_columns(
        sessions, span_start=to_micros("first_ts"), span_end=to_micros("last_ts")
    )
    return merge_spans(spans, CONTAINER, max_gap, {"scrapes": "sum"}).selectExpr(
        *CONTAINER,
        f"{from_micros('span_start')} AS first_ts",
        f"{from_micros('span_end')} AS last_ts",
        "scrapes",
    )


@job
def stream_container_sessions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Sessionize the sample stream by container, with a five-minute inactivity gap."""
    return track_sessions(
        stream_table(spark, data_dir, "metric_samples"),
        workspace or Workspace.scratch(spark),
    )


def track_cpu_usage(samples: DataFrame, workspace: Workspace) -> DataFrame:
    """Update and return `live_cpu_usage`, recomputing only the container names and minutes affected by new samples."""
    history = _open_hourly_table(
        workspace, "cpu_samples", TABLE_SCHEMAS["metric_samples"], writers=0
    )
    schema_ddl = "container_name STRING, eval_ts TIMESTAMP_NTZ, cpu_percent DOUBLE"
    usage_table = _open_hourly_table(
        workspace, "live_cpu_usage", schema_ddl, time="eval_ts"
    )

    def upsert_usage(batch: DataFrame, batch_id: int) -> None:
        history.append(batch, batch_id)
        affected_minutes = materialize(_find_affected_minutes(batch))
        bounds_expr = f"explode(array({from_micros(f'eval_at - {LOOKBACK}')}, {from_micros('eval_at')})) AS ts"
        lookback_samples = history.read_partitions_of(
            affected_minutes.selectExpr(bounds_expr)
        )
        usage_table.upsert(
            compute_cpu_usage(
                lookback_samples, ExplicitEvaluationTimes(affected_minutes)
            ),
            ["container_name", "eval_ts"],
            batch_id,
        )

    process_available_batches(
        filter_usage_samples(samples, CPU_METRIC),
        workspace,
        "live_cpu_usage",
        upsert_usage,
    )
    return usage_table.read()


def _find_affected_minutes(samples: DataFrame) -> DataFrame:
    first_minutes = samples.selectExpr(
        "container_name", f"{ceil_div(to_micros('ts'), MINUTE)} * {MINUTE} AS at"
    ).distinct()
    minutes_expr = f"explode(sequence(at, at + {LOOKBACK - 1}, {MINUTE})) AS eval_at"
    return first_minutes.selectExpr("container_name", minutes_expr).distinct()


@job
def stream_cpu_usage(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute CPU percent over the sample stream, in five-minute windows sliding by one minute."""
    return track_cpu_usage(
        stream_table(spark, data_dir, "metric_samples"),
        workspace or Workspace.scratch(spark),
    )


def join_cpu_and_memory(
    cpu: DataFrame, memory: DataFrame, workspace: Workspace
) -> DataFrame:
    """Update and return `container_scrape_usage`, the full outer join of two sample streams on container and time.

    Spark's stream-stream outer join buffers an unmatched row until the watermark passes and then drops
    any late match. Here a record is written immediately and updated whenever the other side arrives.
    """
    history = _open_hourly_table(
        workspace, "joined_samples", TABLE_SCHEMAS["metric_samples"], writers=0
    )
    schema_ddl = f"{_CONTAINER_SCHEMA}, ts TIMESTAMP_NTZ, cpu_seconds_total DOUBLE, rss_bytes DOUBLE"
    usage_table = _open_hourly_table(workspace, "container_scrape_usage", schema_ddl)
    metric_aggs = (
        f"sum(value) FILTER (WHERE metric = '{CPU_METRIC}') AS cpu_seconds_total",
        f"sum(value) FILTER (WHERE metric = '{MEMORY_METRIC}') AS rss_bytes",
    )

    def upsert_usage(batch: DataFrame, batch_id: int) -> None:
        join_keys = [*CONTAINER, "ts"]
        by_minute = group_by_minute(
            batch.unionByName(history.read_partitions_of(batch, join_keys)),
            labels=CONTAINER,
        )
        by_scrape = by_minute.selectExpr(
            *CONTAINER, "minute", "inline(points)"
        ).groupBy(*CONTAINER, "minute", "at")
        usage_table.upsert(
            with_columns(by_scrape.agg(*exprs(*metric_aggs)), ts=from_micros("at")),
            join_keys,
            batch_id,
        )
        history.append(batch, batch_id)

    process_available_batches(
        cpu.unionByName(memory), workspace, "container_scrape_usage", upsert_usage
    )
    return usage_table.read()


@job
def stream_cpu_memory_join(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Join the CPU and memory streams into one record per container and scrape."""
    cpu = filter_usage_samples(
        stream_table(spark, data_dir, "metric_samples"), CPU_METRIC
    )
    memory = filter_usage_samples(
        stream_table(spark, data_dir, "metric_samples"), MEMORY_METRIC
    )
    return join_cpu_and_memory(cpu, memory, workspace or Workspace.scratch(spark))
