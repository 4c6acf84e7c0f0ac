"""Shared helpers for reading, cleaning and aggregating the sensor history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs
from gaugeworks.functions.numbers import finite_or_null
from gaugeworks.functions.times import HOUR, period_index, period_start
from gaugeworks.sources.inputs import read_table

TIME_ORDER = ("ts", "reading_id")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed sensor history for all homes."""
    return read_table(spark, data_dir, "sensor_readings")


def clean_readings(
    readings: DataFrame, measures: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Select `reading_id`, `home_id`, `ts`, the `also` columns and `measures`, setting non-finite measures to null."""
    measure_exprs = (f"{finite_or_null(measure)} AS {measure}" for measure in measures)
    return readings.selectExpr("reading_id", "home_id", "ts", *also, *measure_exprs)


def clean_timestamped_readings(
    readings: DataFrame, measures: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Drop readings with a null timestamp and apply `clean_readings`."""
    return clean_readings(readings.filter("ts IS NOT NULL"), measures, also)


def valid_temperature_sql(temperature: str) -> str:
    """Build SQL that nulls temperatures outside -30 to 60 degrees Celsius. Faulty sensors report -40 or 85."""
    return f"if({temperature} BETWEEN -30 AND 60, {temperature}, NULL)"


def compute_hourly_means(
    readings: DataFrame, named_exprs: Mapping[str, str]
) -> DataFrame:
    """Average each named expression per `home_id` and clock hour (`hour_start`, indexed by `hour_no`)."""
    return (
        readings.selectExpr("*", f"{period_start('ts', HOUR)} AS hour_start")
        .groupBy("home_id", "hour_start")
        .agg(
            *exprs(
                *(
                    f"avg({expression}) AS {name}"
                    for name, expression in named_exprs.items()
                )
            )
        )
        .selectExpr("*", f"{period_index('hour_start', HOUR)} AS hour_no")
    )


def lag_hours_sql(expression: str, hours: int) -> str:
    """Build SQL for the home's value exactly `hours` hours earlier (later, if negative), or null if there is none.

    Applies to the output of `compute_hourly_means`.
    """
    frame_bound = f"{hours} PRECEDING" if hours >= 0 else f"{-hours} FOLLOWING"
    return f"max({expression}) OVER (PARTITION BY home_id ORDER BY hour_no RANGE BETWEEN {frame_bound} AND {frame_bound})"
