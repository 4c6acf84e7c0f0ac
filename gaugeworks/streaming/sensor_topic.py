"""Streaming jobs over the sensor topic, read from a Kafka broker or the table that emulates it."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import with_columns
from gaugeworks.plans.sensors.landing import (
    LANDED_SCHEMA,
    land_sensor_messages,
    get_landing_folder,
    register_sensor_table,
)
from gaugeworks.plans.sensors.messages import (
    parse_readings,
    typed_fields_sql,
    validate_messages,
)
from gaugeworks.plans.sensors.readings import clean_timestamped_readings
from gaugeworks.registry import job
from gaugeworks.schemas import MEASURE_SCHEMA, MEASURES, SENSOR_TOPIC
from gaugeworks.sources.inputs import MICRO_BATCH_BYTES
from gaugeworks.sources.topics import MessageSource, open_source
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.streaming.deliveries import consume_messages
from gaugeworks.streaming.live_reports import LiveDailyTemperature, LiveReports
from gaugeworks.streaming.runner import process_available_batches
from gaugeworks.workspace import Workspace

_VALIDATED_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, appended_at TIMESTAMP_NTZ, home_id BIGINT, msg_value STRING, "
    f"ts TIMESTAMP_NTZ, {MEASURE_SCHEMA}, verdict STRING"
)


def update_daily_temperature(source: MessageSource, workspace: Workspace) -> DataFrame:
    """Update the stored `live_daily_temperature` report with new messages from the topic and return it."""
    report = LiveDailyTemperature(workspace, "live_daily_temperature")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report.add(parse_readings(batch_df), batch_id)

    consume_messages(
        source, workspace, "live_daily_temperature", process_batch, SENSOR_TOPIC
    )
    return report.read()


@job
def stream_daily_temperature(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Incrementally update the daily temperature report directly from the sensor topic."""
    source = open_source(spark, data_dir, kafka_servers, SENSOR_TOPIC)
    return update_daily_temperature(source, workspace or Workspace.scratch(spark))


def route_messages(
    source: MessageSource, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Validate and route new messages, then return all accepted messages (as typed rows) and all quarantined ones.

    The routes are the two partitions of the `checked_messages` table. A micro-batch commits to both
    atomically, so a message is in exactly one of them whenever the stream stops.
    """
    route_sql = "if(verdict = 'ok', 'accepted', 'quarantine')"
    table = VersionedTable(
        workspace,
        "checked_messages",
        _VALIDATED_SCHEMA,
        partition_by=route_sql,
        writers=0,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            with_columns(
                validate_messages(batch_df),
                msg_value="if(verdict = 'ok', NULL, msg_value)",
            ),
            batch_id,
        )

    consume_messages(source, workspace, "checked_messages", process_batch, SENSOR_TOPIC)
    validated_df = table.read()
    return validated_df.filter("verdict = 'ok'").drop("msg_value"), validated_df.filter(
        "verdict != 'ok'"
    ).drop("ts", *MEASURES)


@job
def stream_message_quarantine(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Validate sensor messages as they arrive, quarantine invalid ones, and return each message's verdict."""
    source = open_source(spark, data_dir, kafka_servers, SENSOR_TOPIC)
    accepted_df, quarantined_df = route_messages(
        source, workspace or Workspace.scratch(spark)
    )
    output_columns = ["partition_id", "msg_offset", "verdict"]
    return accepted_df.select(output_columns).union(
        quarantined_df.select(output_columns)
    )


def update_reports(source: MessageSource, workspace: Workspace) -> LiveReports:
    """Land what is new in the topic, show it in `weather.sensor_data`, and bring the live reports up to date."""
    land_sensor_messages(source, workspace)
    register_sensor_table(workspace)
    # Stream from the landing folder so the reports also pick up data ingested by other jobs in this workspace.
    reader = workspace.spark.readStream.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    landed_df = reader.json(
        get_landing_folder(workspace).uri, LANDED_SCHEMA, recursiveFileLookup=True
    )
    readings = landed_df.filter("home_id IS NOT NULL").selectExpr(
        "struct(partition_id, msg_offset) AS reading_id", "home_id", *typed_fields_sql()
    )
    reports = LiveReports(workspace)
    process_available_batches(
        clean_timestamped_readings(readings, MEASURES),
        workspace,
        "live_reports",
        reports.add,
    )
    return reports


@job
def stream_topic_to_reports(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Update all three reports from the sensor topic, retracting rows invalidated by late messages."""
    source = open_source(spark, data_dir, kafka_servers, SENSOR_TOPIC)
    return update_reports(source, workspace or Workspace.scratch(spark)).by_message()
