"""Incremental table updates and topic replay for the sensor history."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import plain_decimal
from gaugeworks.functions.times import (
    EPOCH,
    from_micros,
    duration_to_micros,
    timestamp_literal,
)
from gaugeworks.operators.joins import has_hot_key
from gaugeworks.plans.sensors.messages import (
    records_to_messages,
    parse_readings,
    filter_sensor_messages,
)
from gaugeworks.plans.sensors.readings import (
    clean_readings,
    read_readings,
    clean_timestamped_readings,
)
from gaugeworks.registry import job
from gaugeworks.schemas import (
    MEASURE_SCHEMA,
    MEASURES,
    ROOMS,
    SENSOR_TOPIC,
    TEMPERATURES,
)
from gaugeworks.sources.inputs import read_for_parsing
from gaugeworks.sources.topics import open_topic
from gaugeworks.sources.versioned import RangePartitionedTable, VersionedTable
from gaugeworks.workspace import Workspace, materialize

FIRST_REPORT_TIME = datetime(2025, 3, 26, 12)

# Hot key threshold: this many readings for one home and timestamp (e.g. from a stuck clock) would overload one task.
HOT_TIME_READINGS = 100_000

_TIME_AND_HOME = ("ts", "home_id")


class CurrentReadings:
    """A persisted table with one row per home and timestamp, partitioned by day.

    `merge_action` records a row's origin: 'kept' from the history, or 'updated' or 'inserted'
    by the latest merge that included it.
    """

    def __init__(self, workspace: Workspace):
        schema = (
            f"home_id BIGINT, ts TIMESTAMP_NTZ, {MEASURE_SCHEMA}, merge_action STRING"
        )
        self.table = RangePartitionedTable(
            workspace, "current_readings", schema, partition_by="date(ts)"
        )

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the table with the last-landed reading per home and timestamp. No-op if already initialized."""
        if self.table.has_reached(0):
            return
        history = clean_timestamped_readings(readings, MEASURES, also=["landed_at"])
        order = "landed_at, reading_id"
        if has_hot_key(history, _TIME_AND_HOME, HOT_TIME_READINGS):
            # Map-side partial aggregation mitigates the skew, at the cost of a second shuffle for the write.
            latest = deduplicate_readings(history, order)
        else:
            latest = deduplicate_readings(
                self.table.dealt_out(history, _TIME_AND_HOME), order, within=["_part"]
            )
        self.table.append(with_columns(latest, merge_action="'kept'"), step=0)

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest message per home and timestamp, replacing all measures. Rewrites only the affected days."""
        parsed = parse_readings(filter_sensor_messages(messages))
        source = materialize(
            deduplicate_readings(parsed, "appended_at, partition_id, msg_offset")
        )
        target = self.table.read_partitions_of(source)
        # Each (home_id, ts) has at most two rows: the source row (null merge_action), followed by the target row.
        combined = self.table.dealt_out(
            target.unionByName(source, allowMissingColumns=True), _TIME_AND_HOME
        )
        key_window = (
            "OVER (PARTITION BY _part, home_id, ts ORDER BY merge_action NULLS FIRST)"
        )
        action_expr = f"nvl(merge_action, nvl2(lead(merge_action) {key_window}, 'updated', 'inserted'))"
        flagged = with_columns(
            combined,
            merge_action=action_expr,
            is_replaced=f"lag(ts) {key_window} IS NOT NULL",
        )
        self.table.replace_partitions(flagged.filter("NOT is_replaced"))


def deduplicate_readings(
    readings: DataFrame, order: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the measures of the last reading by `order` per home, timestamp and any extra keys in `within`."""
    keys = [*within, "home_id", "ts"]
    latest_expr = f"max_by(struct({', '.join(MEASURES)}), struct({order})) AS winner"
    return readings.groupBy(*keys).agg(*exprs(latest_expr)).select(*keys, "winner.*")


@job
def sensor_readings_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the sensor topic into the history, keeping one current row per home and timestamp."""
    current = CurrentReadings(workspace or Workspace.scratch(spark))
    current.start_from(read_readings(spark, data_dir))
    current.merge(read_for_parsing(spark, data_dir, "topic_messages"))
    return current.table.read()


class DailyTemperatureReport:
    """The daily temperature report, partitioned by date. Stores sums and counts so late readings can be merged in."""

    _SUMS = {
        "readings": ("BIGINT", "count(*)"),
        **{f"sum_{room}": ("DOUBLE", f"sum(temperature_{room})") for room in ROOMS},
        **{f"count_{room}": ("BIGINT", f"count(temperature_{room})") for room in ROOMS},
    }

    def __init__(self, workspace: Workspace):
        sums_schema = ", ".join(
            f"{name} {data_type}" for name, (data_type, _) in self._SUMS.items()
        )
        schema = f"home_id BIGINT, record_date DATE, {sums_schema}, first_refresh BIGINT, last_refresh BIGINT"
        self.table = VersionedTable(
            workspace, "daily_temperature", schema, partition_by="record_date"
        )

    def refresh(self, readings: DataFrame, landed_before: datetime) -> None:
        """Merge in the readings that landed since the last refresh and before `landed_before`.

        The table stores that time as its high-water mark, so refreshes are idempotent.
        """
        watermark = duration_to_micros(landed_before - EPOCH)
        previous_watermark = self.table.step
        if self.table.has_reached(watermark):
            return
        new_readings = readings.filter(
            f"landed_at < {timestamp_literal(landed_before)}"
        )
        if previous_watermark is not None:
            new_readings = new_readings.filter(
                f"landed_at >= {from_micros(str(previous_watermark))}"
            )
        daily_totals = (
            clean_timestamped_readings(new_readings, TEMPERATURES)
            .groupBy(*exprs("home_id", "date(ts) AS record_date"))
            .agg(
                *exprs(
                    *(
                        f"{agg_expr} AS {name}"
                        for name, (_, agg_expr) in self._SUMS.items()
                    )
                )
            )
            .selectExpr(
                "*", f"{watermark}L AS first_refresh", f"{watermark}L AS last_refresh"
            )
        )
        aggregations = dict.fromkeys(self._SUMS, "sum") | {
            "first_refresh": "min",
            "last_refresh": "max",
        }
        merge_exprs = exprs(
            *(
                f"{agg_func}({name}) AS {name}"
                for name, agg_func in aggregations.items()
            )
        )
        self.table.merge(
            daily_totals,
            lambda target, source: target.unionByName(source)
            .groupBy("home_id", "record_date")
            .agg(*merge_exprs),
            watermark,
        )

    def read(self) -> DataFrame:
        """Return the report. `refresh_action` shows whether the latest refresh 'added', 'revised' or 'kept' a row."""
        watermark = self.table.step or 0
        action_expr = f"CASE {watermark}L WHEN first_refresh THEN 'added' WHEN last_refresh THEN 'revised' ELSE 'kept' END"
        mean_exprs = (
            f"try_divide(sum_{room}, count_{room}) AS avg_temp_{room}" for room in ROOMS
        )
        return self.table.read().selectExpr(
            "home_id",
            "record_date",
            "readings",
            *mean_exprs,
            f"{action_expr} AS refresh_action",
        )


@job
def daily_temperature_refresh(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the daily temperature report, updating only the days with new readings.

    A new report is first built as of `FIRST_REPORT_TIME`. It is then refreshed with the readings that landed
    before `at` (by default, all of them). While ingestion is running, pass a cutoff that safely lags behind it.
    """
    readings = read_readings(spark, data_dir)
    if at is None:
        max_landed_at = readings.selectExpr(
            f"greatest(max(landed_at), {timestamp_literal(FIRST_REPORT_TIME)})"
        ).first()[0]
        at = max_landed_at + timedelta(microseconds=1)
    report = DailyTemperatureReport(workspace or Workspace.scratch(spark))
    report.refresh(readings, min(FIRST_REPORT_TIME, at))
    report.refresh(readings, at)
    return report.read()


def readings_to_messages(readings: DataFrame) -> DataFrame:
    """Serialize typed readings as sensor topic messages. Non-finite values become null."""
    decimal_exprs = (f"{plain_decimal(measure)} AS {measure}" for measure in MEASURES)
    return records_to_messages(
        clean_readings(readings, MEASURES).selectExpr(
            "home_id", "ts AS timestamp", *decimal_exprs
        )
    )


@job
def topic_publish_rows(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish the full history to the sensor topic to backfill a new consumer, and count its messages per home."""
    topic = open_topic(
        workspace or Workspace.scratch(spark), SENSOR_TOPIC, kafka_servers
    )
    topic.publish(readings_to_messages(read_readings(spark, data_dir)))
    return topic.read().groupBy("home_id").agg(*exprs("count(*) AS messages"))
