"""Streaming jobs over the typed sensor readings.

Per-home state is kept in a small stored table rather than in per-key operator state. This lets a
micro-batch use the batch operators that split large groups, spreading a high-volume home over many tasks.
Output is committed before the state table, so a replayed batch sees the same state as its first attempt.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, unpivot_expr, with_columns
from gaugeworks.functions.times import seconds_between
from gaugeworks.operators.ordered import Running, with_running_aggregates
from gaugeworks.operators.ranking import top_per_key
from gaugeworks.plans.sensors.changes import LAG_READINGS, humidity_jumps
from gaugeworks.plans.sensors.readings import clean_timestamped_readings
from gaugeworks.registry import job
from gaugeworks.schemas import HUMIDITIES, MEASURE_SCHEMA, MEASURES, ROOMS
from gaugeworks.sources.inputs import stream_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.streaming.runner import (
    process_available_batches,
    make_chunked_handler,
    upsert_streaming_aggregate,
)
from gaugeworks.workspace import Workspace, materialize

_READING_SCHEMA = "reading_id BIGINT, home_id BIGINT, ts TIMESTAMP_NTZ"
_IS_FRESH_SQL = "newest_ts IS NULL OR ts > newest_ts"


def deduplicate_reading_stream(readings: DataFrame, workspace: Workspace) -> DataFrame:
    """Append the first reading to arrive for each home and timestamp to `distinct_readings`, and return that table.

    The output table doubles as the deduplication state: each batch is checked only against the date partitions it touches.
    """
    schema = f"home_id BIGINT, ts TIMESTAMP_NTZ, reading_id BIGINT, landed_at TIMESTAMP_NTZ, {MEASURE_SCHEMA}"
    distinct_table = VersionedTable(
        workspace, "distinct_readings", schema, partition_by="date(ts)"
    )
    earliest_sql = (
        f"min(struct(landed_at, reading_id, {', '.join(MEASURES)})) AS earliest"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = (
            batch_df.groupBy("home_id", "ts")
            .agg(*exprs(earliest_sql))
            .select("home_id", "ts", "earliest.*")
        )
        distinct_table.append(
            earliest_df.join(
                distinct_table.read_partitions_of(batch_df),
                ["home_id", "ts"],
                "left_anti",
            ),
            batch_id,
        )

    cleaned_df = clean_timestamped_readings(readings, MEASURES, ["landed_at"])
    process_available_batches(
        cleaned_df,
        workspace,
        "distinct_readings",
        make_chunked_handler(process_batch, "landed_at"),
    )
    return distinct_table.read()


@job
def stream_distinct_readings(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate the reading stream, keeping the first to arrive for each home and timestamp."""
    readings = stream_table(spark, data_dir, "sensor_readings", in_order=True)
    return deduplicate_reading_stream(readings, workspace or Workspace.scratch(spark))


def _with_high_watermark(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union the batch with the state and add `newest_ts`, the home's maximum timestamp among earlier arrivals.

    Readings that arrive together are ordered by event time. Those without `landed_at` sort first.
    """
    readings = batch_df.unionByName(state_df, allowMissingColumns=True)
    return with_running_aggregates(
        readings,
        ["home_id"],
        ["landed_at", "ts", "reading_id"],
        {"newest_ts": Running.highest("ts")},
    )


def raise_humidity_alerts(readings: DataFrame, workspace: Workspace) -> DataFrame:
    """Append humidity jumps among fresh readings to `humidity_alerts`, and return all alerts.

    A reading is fresh if its timestamp is later than that of every earlier arrival from the same home.
    """
    change_schema = ", ".join(f"change_{room} DOUBLE" for room in ROOMS)
    humidity_schema = ", ".join(f"{humidity} FLOAT" for humidity in HUMIDITIES)
    alerts_table = VersionedTable(
        workspace, "humidity_alerts", f"{_READING_SCHEMA}, {change_schema}"
    )
    state_table = VersionedTable(
        workspace, "recent_humidity", f"{_READING_SCHEMA}, {humidity_schema}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_reached(batch_id):
            return
        watermarked_df = _with_high_watermark(batch_df, state_table.read())
        fresh_df = materialize(
            watermarked_df.filter(_IS_FRESH_SQL).drop("landed_at", "newest_ts")
        )
        # Readings from the state table sort first for each home and have no lagged value, so they cannot alert again.
        alerts_table.append(humidity_jumps(fresh_df), batch_id)
        state_table.replace_partitions(
            top_per_key(fresh_df, ["home_id"], ["ts DESC"], LAG_READINGS, "age"),
            batch_id,
        )

    cleaned_df = clean_timestamped_readings(readings, HUMIDITIES, ["landed_at"])
    process_available_batches(
        cleaned_df,
        workspace,
        "humidity_alerts",
        make_chunked_handler(process_batch, "landed_at"),
    )
    return alerts_table.read()


@job
def stream_humidity_changes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream humidity change alerts, comparing each fresh reading with the one four readings earlier."""
    readings = stream_table(spark, data_dir, "sensor_readings", in_order=True)
    return raise_humidity_alerts(readings, workspace or Workspace.scratch(spark))


def flag_late_readings(
    readings: DataFrame, workspace: Workspace, allowed_lateness_seconds: float = 3600
) -> DataFrame:
    """Append readings too far behind their home's high watermark to `late_readings`, and return that table."""
    lateness_schema = "newest_ts TIMESTAMP_NTZ, behind_seconds DOUBLE"
    late_table = VersionedTable(
        workspace, "late_readings", f"{_READING_SCHEMA}, {lateness_schema}"
    )
    state_table = VersionedTable(
        workspace,
        "newest_times",
        "home_id BIGINT, landed_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_reached(batch_id):
            return
        watermarked_df = materialize(_with_high_watermark(batch_df, state_table.read()))
        lateness_df = with_columns(
            watermarked_df, behind_seconds=seconds_between("ts", "newest_ts")
        )
        late_table.append(
            lateness_df.filter(f"behind_seconds > {allowed_lateness_seconds}"), batch_id
        )
        # Keep two watermarks: rows with the latest `landed_at` may continue in the next batch and need the previous one.
        watermark_updates_df = (
            watermarked_df.filter(_IS_FRESH_SQL)
            .groupBy("home_id", "landed_at")
            .agg(*exprs("max(ts) AS ts"))
        )
        state_table.replace_partitions(
            top_per_key(
                watermark_updates_df, ["home_id"], ["landed_at DESC"], 2, "age"
            ),
            batch_id,
        )

    process_available_batches(
        clean_timestamped_readings(readings, [], ["landed_at"]),
        workspace,
        "late_readings",
        make_chunked_handler(process_batch, "landed_at"),
    )
    return late_table.read()


@job
def stream_late_readings(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Flag readings over an hour behind their home's high watermark, to show which reports need revising."""
    readings = stream_table(spark, data_dir, "sensor_readings", in_order=True)
    return flag_late_readings(readings, workspace or Workspace.scratch(spark))


def get_latest_values(readings: DataFrame) -> DataFrame:
    """Return the latest finite value for each home and measure. Supports streams in any arrival order."""
    latest_exprs = (
        f"max(nvl2({measure}, struct(ts, landed_at, reading_id, {measure} AS value), NULL)) AS {measure}"
        for measure in MEASURES
    )
    latest_by_home_df = (
        clean_timestamped_readings(readings, MEASURES, ["landed_at"])
        .groupBy("home_id")
        .agg(*exprs(*latest_exprs))
    )
    unpivot_sql = unpivot_expr(
        "measure_name",
        MEASURES,
        reading_id="{}.reading_id",
        ts="{}.ts",
        latest_value="{}.value",
    )
    return latest_by_home_df.selectExpr("home_id", unpivot_sql).filter(
        "latest_value IS NOT NULL"
    )


@job
def stream_latest_room_state(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the last known value of every sensor into a live table."""
    latest_df = get_latest_values(stream_table(spark, data_dir, "sensor_readings"))
    return upsert_streaming_aggregate(
        latest_df,
        ["home_id", "measure_name"],
        workspace or Workspace.scratch(spark),
        "room_state",
    )
