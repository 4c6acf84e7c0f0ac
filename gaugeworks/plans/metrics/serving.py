"""Serve metric queries and export JSON responses for monitoring clients."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, quoted, with_columns, with_column_evaluated_once
from gaugeworks.functions.numbers import ceil_div, plain_decimal
from gaugeworks.functions.times import (
    EPOCH,
    SECOND,
    from_micros,
    duration_to_micros,
    period_index,
    to_micros,
)
from gaugeworks.operators.joins import lookup_join
from gaugeworks.plans.metrics.lookback import (
    EVAL_TS,
    LOOKBACK,
    Grid,
    ExplicitEvaluationTimes,
    gauge_values,
    lookback_summaries,
)
from gaugeworks.plans.metrics.samples import (
    CPU_METRIC,
    MEMORY_METRIC,
    read_samples,
    get_time_range,
    filter_usage_samples,
)
from gaugeworks.plans.metrics.usage import (
    compute_cpu_usage,
    cpu_usage_range,
    compute_memory_usage,
    memory_usage_range,
)
from gaugeworks.registry import job
from gaugeworks.sources.files import write_concatenated_files
from gaugeworks.sources.inputs import read_table
from gaugeworks.workspace import Workspace, materialize

_STEP_PATTERN = quoted(r"\A([0-9]+)([smh]?)\z")
# Exceeds any date range but still fits in 64 bits as microseconds.
_MAX_STEP_SECONDS = 10**12
_STEPS_PER_ROW = 10_000


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into a `metric`, a range (`start_at`, `end_at`, `step`) in microseconds and an `is_valid` flag.

    A step is a positive integer with an optional unit s, m or h. An instant request becomes a single-point range.
    """
    unit_seconds = f"CASE regexp_extract(step_text, {_STEP_PATTERN}, 2) WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END"
    step_seconds = f"nvl(try_cast(regexp_extract(step_text, {_STEP_PATTERN}, 1) AS DOUBLE), 0) * {unit_seconds}"
    ranges = requests.selectExpr(
        "request_id",
        f"CASE usage_kind WHEN 'cpu' THEN '{CPU_METRIC}' WHEN 'memory' THEN '{MEMORY_METRIC}' END AS metric",
        f"{to_micros('if(is_instant, asked_at, range_start)')} AS start_at",
        f"{to_micros('if(is_instant, asked_at, range_end)')} AS end_at",
        f"if(is_instant, 1, bigint(least({step_seconds}, {_MAX_STEP_SECONDS}))) * {SECOND} AS step",
    )
    return with_columns(
        ranges,
        is_valid="(metric IS NOT NULL AND start_at <= end_at AND step > 0) IS TRUE",
    )


def evaluate_requests(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Evaluate all requests in one pass over the samples, deduplicating evaluation times across requests.

    `outcome` is 'ok' on rows with a value. A request with no results gets a single 'empty' or 'invalid' row.
    """
    validated = validate_requests(requests)
    requested_times = materialize(
        _expand_eval_times(validated.filter("is_valid"), *get_time_range(samples))
    )
    eval_times = ExplicitEvaluationTimes(
        requested_times.select("metric", "eval_at").distinct()
    )
    cpu = with_columns(
        lookback_summaries(filter_usage_samples(samples, CPU_METRIC), eval_times),
        value="100 * rate_per_second",
    )
    memory = with_columns(
        gauge_values(filter_usage_samples(samples, MEMORY_METRIC), eval_times),
        value="last_value",
    )
    usage = materialize(
        cpu.unionByName(memory, allowMissingColumns=True)
        .groupBy("metric", "eval_at", "container_name")
        .agg(*exprs("sum(value) AS usage_value"))
        .filter("usage_value IS NOT NULL")
    )
    results = lookup_join(
        usage, requested_times, ["metric", "eval_at"], "container_name"
    )
    matched = requested_times.join(
        usage.select("metric", "eval_at").distinct(), ["metric", "eval_at"]
    )
    unmatched = validated.join(
        matched.select("request_id").distinct(), "request_id", "left_anti"
    )
    return results.selectExpr(
        "request_id", "'ok' AS outcome", EVAL_TS, "container_name", "usage_value"
    ).unionByName(
        unmatched.selectExpr(
            "request_id", "if(is_valid, 'empty', 'invalid') AS outcome"
        ),
        allowMissingColumns=True,
    )


def _expand_eval_times(
    ranges: DataFrame, min_ts: datetime, max_ts: datetime
) -> DataFrame:
    """Explode ranges into evaluation times, clipped to the data's time range plus lookback to bound the cost."""
    earliest = duration_to_micros(min_ts - EPOCH)
    latest = duration_to_micros(max_ts - EPOCH) + LOOKBACK
    step_bounds = with_columns(
        ranges.filter(f"start_at <= {latest}L"),
        first_step=f"greatest({ceil_div(f'{earliest}L - start_at', 'step')}, 0)",
        last_step=f"(least(end_at, {latest}L) - start_at) div step",
    )
    chunk_starts = f"explode(if(first_step <= last_step, sequence(first_step, last_step, {_STEPS_PER_ROW}), NULL))"
    step_indexes = (
        f"explode(sequence(portion, least(portion + {_STEPS_PER_ROW - 1}, last_step)))"
    )
    exploded = with_columns(
        with_columns(step_bounds, portion=chunk_starts), step_no=step_indexes
    )
    return exploded.selectExpr(
        "request_id", "metric", "start_at + step_no * step AS eval_at"
    )


@job
def metric_requests_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and evaluate a table of instant and range requests for CPU or memory usage."""
    return evaluate_requests(
        read_table(spark, data_dir, "metric_requests"), read_samples(spark, data_dir)
    )


def build_range_documents(usage: DataFrame, value_col: str) -> DataFrame:
    """Build one JSON document per container name.

    `json_text` has the form `{"metric": {"name": ...}, "values": [[epoch seconds, "value"], ...]}`.
    """
    pair_expr = f"""concat('[', {period_index("eval_ts", SECOND)}, ',"', {plain_decimal(value_col)}, '"]')"""
    return (
        usage.groupBy("container_name")
        .agg(
            *exprs(
                f"sort_array(collect_list(struct(eval_ts, {pair_expr} AS pair))) AS steps"
            )
        )
        .selectExpr("""concat(
                '{"metric":', to_json(struct(container_name AS name)), ',"values":[', array_join(steps.pair, ','), ']}'
            ) AS json_text""")
    )


def export_range(usage: DataFrame, value_col: str, workspace: Workspace) -> DataFrame:
    """Write `build_range_documents` output as JSON lines to a new directory under `exports/`.

    Returns one row per written document, with its point count and time range.
    """
    output_dir = workspace.path(
        "exports", f"{value_col}_{datetime.now():%Y%m%d_%H%M%S_%f}"
    )
    build_range_documents(usage, value_col).write.text(output_dir)

    schema = "metric STRUCT<name: STRING>, `values` ARRAY<ARRAY<STRING>>"
    return with_column_evaluated_once(
        workspace.spark.read.text(output_dir),
        "document",
        f"from_json(value, '{schema}')",
    ).selectExpr(
        "document.metric.name AS container_name",
        "bigint(size(document.values)) AS points",
        f"{from_micros(f'bigint(document.values[0][0]) * {SECOND}')} AS first_ts",
        f"{from_micros(f'bigint(element_at(document.values, -1)[0]) * {SECOND}')} AS last_ts",
        "value AS json_text",
    )


@job
def metric_range_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    grid: Grid | None = None,
) -> DataFrame:
    """Export memory usage over a range as JSON lines, one document per container name."""
    return export_range(
        memory_usage_range(spark, data_dir, grid),
        "rss_bytes",
        workspace or Workspace.scratch(spark),
    )


@job
def cpu_range_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    grid: Grid | None = None,
) -> DataFrame:
    """Export CPU percent over a range as JSON lines, one document per container name."""
    return export_range(
        cpu_usage_range(spark, data_dir, grid),
        "cpu_percent",
        workspace or Workspace.scratch(spark),
    )


def build_instant_documents(samples: DataFrame, at: datetime) -> DataFrame:
    """Return CPU and memory usage per container name at the given time, each with a JSON document.

    `json_text` has the form `{"metric": {"name": ...}, "value": [seconds, "value"]}`.
    """
    usage_by_kind = {
        "cpu": compute_cpu_usage(samples, Grid.instant(at)),
        "memory": compute_memory_usage(samples, Grid.instant(at)),
    }
    cpu, memory = (
        usage.selectExpr(f"'{kind}'", "*") for kind, usage in usage_by_kind.items()
    )
    epoch_seconds = Decimal(duration_to_micros(at - EPOCH)) / SECOND
    document_expr = f"""concat(
        '{{"metric":', to_json(struct(container_name AS name)),
        ',"value":[{epoch_seconds:f},"', {plain_decimal("usage_value")}, '"]}}')"""
    usage = cpu.union(memory).toDF(
        "usage_kind", "container_name", "eval_ts", "usage_value"
    )
    return with_columns(usage, json_text=document_expr)


@job
def metric_instant_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Export CPU and memory usage at the given time as JSON responses for monitoring clients.

    `at` defaults to the latest sample timestamp. Each run overwrites `exports/instant/cpu.json` and `memory.json`,
    even when a result is empty, and returns their documents.
    """
    samples = read_samples(spark, data_dir)
    documents = materialize(
        build_instant_documents(samples, at or get_time_range(samples)[1])
    )
    entries = documents.unionByName(
        spark.sql("SELECT explode(array('cpu', 'memory')) AS usage_kind"), True
    )
    write_concatenated_files(
        entries.selectExpr(
            "usage_kind || '.json' AS path",
            "container_name AS place",
            "json_text AS piece",
        ),
        (workspace or Workspace.scratch(spark)).path("exports", "instant"),
        head='{"status":"success","data":{"resultType":"vector","result":[',
        separator=",",
        tail="]}}\n",
    )
    return documents
