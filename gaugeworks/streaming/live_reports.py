"""The three sensor reports as incrementally updated tables that accept out-of-order readings.

Each table records its last committed batch id, so a batch replayed after a restart is not double-counted.
"""

from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import strict_greatest
from gaugeworks.operators.joins import lookup_join
from gaugeworks.plans.sensors.changes import LAG_READINGS, humidity_jumps
from gaugeworks.schemas import AIR_MEASURES, HUMIDITIES, ROOMS
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import Workspace, materialize

_DAY_KEYS = ["home_id", "record_date"]
_READING_SCHEMA = "reading_id STRUCT<partition_id: BIGINT, msg_offset: BIGINT>, home_id BIGINT, record_date DATE, ts TIMESTAMP_NTZ"
_MEAN_EXPRS = {
    f"avg_temp_{room}": f"try_divide(sum_{room}, count_{room})" for room in ROOMS
}
_CHANGE_COLUMNS = [f"change_{room}" for room in ROOMS]


class LiveDailyTemperature:
    """Mean temperatures per home and day, stored with running sums and counts for incremental updates."""

    def __init__(self, workspace: Workspace, name: str):
        rooms_ddl = ", ".join(
            f"avg_temp_{room} DOUBLE, sum_{room} DOUBLE, count_{room} BIGINT"
            for room in ROOMS
        )
        schema_ddl = f"home_id BIGINT, record_date DATE, readings BIGINT, {rooms_ddl}"
        self._table = VersionedTable(
            workspace, name, schema_ddl, partition_by="trunc(record_date, 'month')"
        )

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Add the readings to the running totals, upserting only the affected homes and days."""
        measures = {"readings": "1L"}
        for room in ROOMS:
            measures |= {
                f"sum_{room}": f"temperature_{room}",
                f"count_{room}": f"nvl2(temperature_{room}, 1L, 0L)",
            }
        sums = exprs(*(f"sum({name}) AS {name}" for name in measures))
        batch_totals = materialize(
            with_columns(readings, record_date="date(ts)", **measures)
            .groupBy(_DAY_KEYS)
            .agg(*sums)
        )
        totals = (
            batch_totals.unionByName(
                self._table.read_partitions_of(batch_totals, _DAY_KEYS), True
            )
            .groupBy(_DAY_KEYS)
            .agg(*sums)
        )
        self._table.upsert(with_columns(totals, **_MEAN_EXPRS), _DAY_KEYS, batch_id)

    def read(self) -> DataFrame:
        """Return the reading count and mean temperatures per home and day."""
        return self._table.read().select(*_DAY_KEYS, "readings", *_MEAN_EXPRS)


class LiveReports:
    """The `daily_temperature`, `worst_air` and `humidity_changes` tables under `live_reports/`.

    `worst_air` stores values without ranks, since one new reading would change most ranks.
    """

    def __init__(self, workspace: Workspace):
        def open_daily_table(
            name: str, columns: list[str], data_type: str
        ) -> VersionedTable:
            measures_ddl = ", ".join(f"{column} {data_type}" for column in columns)
            return VersionedTable(
                workspace,
                f"live_reports/{name}",
                f"{_READING_SCHEMA}, {measures_ddl}",
                "record_date",
            )

        self._daily = LiveDailyTemperature(workspace, "live_reports/daily_temperature")
        self._worst_air = open_daily_table(
            "worst_air", [*AIR_MEASURES, "max_air_quality"], "FLOAT"
        )
        self._humidities = open_daily_table("humidities", list(HUMIDITIES), "FLOAT")
        self._changes = open_daily_table("humidity_changes", _CHANGE_COLUMNS, "DOUBLE")

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Update the reports with new timestamped readings, however late they arrive."""
        readings = materialize(with_columns(readings, record_date="date(ts)"))
        self._daily.add(readings, batch_id)
        self._worst_air.append(
            with_columns(readings, max_air_quality=strict_greatest(AIR_MEASURES)),
            batch_id,
        )
        self._humidities.append(readings, batch_id)

        days_to_read = materialize(self._days_around(readings))
        days_to_update = days_to_read.filter("is_revised").select(_DAY_KEYS)
        jumps = humidity_jumps(
            materialize(self._humidities.read_partitions_of(days_to_read, _DAY_KEYS))
        )
        jumps = lookup_join(
            with_columns(jumps, record_date="date(ts)"),
            days_to_update,
            _DAY_KEYS,
            "reading_id",
        )
        self._changes.upsert(
            jumps,
            ["reading_id"],
            batch_id,
            replacing=self._changes.read_partitions_of(days_to_update, _DAY_KEYS),
        )

    def by_message(self) -> DataFrame:
        """Join the three reports into one row per message."""
        changes = self._changes.read().select("reading_id", *_CHANGE_COLUMNS)
        joined = lookup_join(
            self._worst_air.read(), self._daily.read(), _DAY_KEYS, "reading_id"
        )
        joined = joined.join(changes, "reading_id", "left")
        return joined.select(
            "reading_id.*",
            "home_id",
            "ts",
            *_MEAN_EXPRS,
            "max_air_quality",
            *_CHANGE_COLUMNS,
        )

    def _days_around(self, readings: DataFrame) -> DataFrame:
        """Return the days within `LAG_READINGS` readings of new data, flagging those to recompute as `is_revised`.

        The days are found from the daily reading counts, so gaps of any length in a home's data are handled.
        """
        batch_days = readings.selectExpr(*_DAY_KEYS, "true AS is_touched").distinct()
        days = (
            self._daily.read()
            .join(batch_days, "home_id", "left_semi")
            .join(batch_days, _DAY_KEYS, "left")
        )
        asc_window, desc_window = (
            f"OVER (PARTITION BY home_id ORDER BY record_date {direction})"
            for direction in ("ASC", "DESC")
        )
        days = with_columns(days, through=f"sum(readings) {asc_window}")
        days = with_columns(
            days,
            is_revised=f"through - readings - max(if(is_touched, through, NULL)) {asc_window} < {LAG_READINGS}",
            is_before=f"min(if(is_touched, through - readings, NULL)) {desc_window} - through < {LAG_READINGS}",
        )
        return days.filter("is_revised OR is_before").select(*_DAY_KEYS, "is_revised")
