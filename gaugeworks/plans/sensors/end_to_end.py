"""End-to-end pipeline: publish CSV records to a topic, land the messages in a table and build three reports."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.plans.sensors.air import ranked_by_air
from gaugeworks.plans.sensors.changes import humidity_jumps
from gaugeworks.plans.sensors.exports import publish_intake, populate_intake
from gaugeworks.plans.sensors.landing import land_sensor_messages, register_sensor_table
from gaugeworks.plans.sensors.temperature import compute_daily_means
from gaugeworks.registry import job
from gaugeworks.schemas import HUMIDITIES, ROOMS, SENSOR_TOPIC
from gaugeworks.sources.topics import Topic, open_topic
from gaugeworks.sources.versioned import store_table
from gaugeworks.workspace import Workspace, materialize

log = logging.getLogger(__name__)

# CSV records have no ID, so break timestamp ties by value to keep the report deterministic.
_RECORD_ORDER = ("ts", *HUMIDITIES, "reading_id")


class StepFailedError(RuntimeError):
    """Raised when a pipeline step fails. `step` is its name and `__cause__` is the original exception."""

    def __init__(self, step: str, error: Exception):
        super().__init__(f"Step '{step}' failed: {error}")
        self.step = step


@dataclass(frozen=True)
class SensorReports:
    """The report tables written by the pipeline."""

    daily_temperature: DataFrame
    worst_air: DataFrame
    humidity_changes: DataFrame

    def by_day(self) -> DataFrame:
        """Aggregate the three reports into one row per home and day."""
        air_quality = self.worst_air.selectExpr(
            "home_id", "date(ts) AS record_date", "max_air_quality"
        )
        jumps = self.humidity_changes.selectExpr(
            "home_id", "date(ts) AS record_date", "true AS jumped"
        )
        combined = self.daily_temperature.unionByName(air_quality, True).unionByName(
            jumps, True
        )
        metric_columns = [
            "readings",
            *(f"avg_temp_{room}" for room in ROOMS),
            "max_air_quality",
        ]
        return combined.groupBy("home_id", "record_date").agg(
            *exprs(
                *(f"max({column}) AS {column}" for column in metric_columns),
                "count(jumped) AS humidity_jumps",
            )
        )


def run_sensor_job(
    intake_folder: str, workspace: Workspace, topic: Topic | None = None
) -> SensorReports:
    """Publish a folder's new CSV files, land the messages, register the table and write the reports.

    The reports cover the topic's full history. Every step that adds data checkpoints its progress
    in the workspace, so rerunning after a failure resumes without duplicating records.
    """
    topic = topic or open_topic(workspace, SENSOR_TOPIC)
    with _wrap_step_errors("publish"):
        published_count = publish_intake(intake_folder, topic, workspace)
        log.info("Published %d messages", published_count)
    return build_topic_reports(topic, workspace)


def build_topic_reports(topic: Topic, workspace: Workspace) -> SensorReports:
    """Land new messages from the topic and write the reports under `reports/`. Idempotent."""
    with _wrap_step_errors("land"):
        land_sensor_messages(topic, workspace)
    with _wrap_step_errors("register_table"):
        table = workspace.spark.table(register_sensor_table(workspace))
    with _wrap_step_errors("read_table"):
        readings = materialize(
            with_columns(table, reading_id="monotonically_increasing_id()")
        )
    with _wrap_step_errors("daily_temperature"):
        daily_means = _store_report(
            compute_daily_means(readings).orderBy("record_date", "home_id"),
            workspace,
            "daily_temperature",
        )
    with _wrap_step_errors("worst_air"):
        worst_air = _store_report(ranked_by_air(readings), workspace, "worst_air")
    with _wrap_step_errors("humidity_changes"):
        changes = _store_report(
            humidity_jumps(readings, order=_RECORD_ORDER), workspace, "humidity_changes"
        )
    return SensorReports(daily_means, worst_air, changes)


@job
def sensor_csv_to_reports(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Run the sensor CSV pipeline end to end and summarise the three reports per home and day.

    Files are read from `csv_folder` if given, otherwise from the `sensor_files` table.
    """
    workspace = workspace or Workspace.scratch(spark)
    with _wrap_step_errors("receive"):
        folder = csv_folder or populate_intake(spark, data_dir, workspace)
    return run_sensor_job(
        folder, workspace, open_topic(workspace, SENSOR_TOPIC, kafka_servers)
    ).by_day()


@contextmanager
def _wrap_step_errors(name: str) -> Iterator[None]:
    log.info("Starting step '%s'", name)
    try:
        yield
    except Exception as error:
        raise StepFailedError(name, error) from error


def _store_report(report: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    return store_table(report.drop("reading_id"), workspace, f"reports/{name}")
