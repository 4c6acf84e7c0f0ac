"""Temperature and climate reports."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, unpivot_expr, with_columns
from gaugeworks.functions.numbers import safe_corr, finite_or_null
from gaugeworks.functions.times import DAY, HOUR, SECOND, period_start, to_micros
from gaugeworks.operators.ordered import Running, with_running_aggregates
from gaugeworks.plans.sensors.readings import (
    compute_hourly_means,
    lag_hours_sql,
    valid_temperature_sql,
    read_readings,
    clean_timestamped_readings,
)
from gaugeworks.registry import job
from gaugeworks.schemas import INDOOR_ROOMS, MEASURES, ROOMS, TEMPERATURES

MEAN_TEMPERATURE_EXPRS = tuple(
    f"avg({finite_or_null(f'temperature_{room}')}) AS avg_temp_{room}" for room in ROOMS
)


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute the reading count and each room's mean temperature per home and day. Supports streaming DataFrames."""
    grouped_by_day = readings.groupBy(*exprs("home_id", "date(ts) AS record_date"))
    return grouped_by_day.agg(*exprs("count(*) AS readings", *MEAN_TEMPERATURE_EXPRS))


@job
def daily_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's mean temperature per home and calendar day, sorted by ascending date.

    Readings without a timestamp are grouped into one row per home with a null date.
    """
    return (
        compute_daily_means(read_readings(spark, data_dir))
        .drop("readings")
        .orderBy("record_date", "home_id")
    )


def compute_time_weighted_daily_means(
    readings: DataFrame, max_duration: int = HOUR
) -> DataFrame:
    """Compute daily means, weighting each value by the duration until the room's next value.

    Durations are capped at `max_duration` microseconds, and any portion past midnight counts towards the next day.
    If several values share a timestamp, the one with the highest `reading_id` is used.
    """
    if not 0 < max_duration <= DAY:
        raise ValueError("A value must hold for some time and for a day at most.")
    # In descending time order, the closest preceding reading is the next one in time, which ends the value's duration.
    with_next = with_running_aggregates(
        with_columns(
            clean_timestamped_readings(readings, TEMPERATURES), at=to_micros("ts")
        ),
        ["home_id"],
        ["-at", "~reading_id"],
        {
            f"next_{room}": Running.latest(f"nvl2(temperature_{room}, at, NULL)")
            for room in ROOMS
        },
    )
    durations = with_next.selectExpr(
        "home_id",
        "date(ts) AS day",
        f"{DAY} - pmod(at, {DAY}) AS until_midnight",
        unpivot_expr(
            "room",
            ROOMS,
            temperature="temperature_{}",
            hold=f"least(next_{{}} - at, {max_duration})",
        ),
    ).filter("temperature IS NOT NULL")
    daily_durations = durations.selectExpr(
        "*",
        "stack(2, day, least(hold, until_midnight), day + 1, hold - until_midnight) AS (record_date, held)",
    ).filter("held > 0")
    return daily_durations.groupBy("home_id", "room", "record_date").agg(
        *exprs(
            f"sum(held) / {SECOND}D AS covered_seconds",
            "sum(double(temperature) * held) / sum(held) AS avg_temp",
        )
    )


@job
def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted daily mean temperature, avoiding bias from bursts, duplicates and outages."""
    return compute_time_weighted_daily_means(read_readings(spark, data_dir))


def roll_up_temperatures(readings: DataFrame) -> DataFrame:
    """Summarise each room by hour, day and month in one scan. Days and months roll up from the hourly aggregates."""
    agg_templates = {
        "temp_sum": "sum(temperature_{})",
        "temp_count": "count(temperature_{})",
        "temp_min": "min(temperature_{})",
        "temp_max": "max(temperature_{})",
        "humidity_sum": "sum(humidity_{})",
        "humidity_count": "count(humidity_{})",
        "air_max": "max(air_{})",
    }
    room_exprs = [
        f"{template.format(room)} AS {name}_{room}"
        for name, template in agg_templates.items()
        for room in ROOMS
    ]
    hourly = (
        clean_timestamped_readings(readings, MEASURES)
        .selectExpr("*", f"{period_start('ts', HOUR)} AS hour")
        .groupBy("home_id", "hour")
        .agg(*exprs("count(*) AS readings", *room_exprs))
        .selectExpr(
            "home_id",
            "hour",
            "CAST(date(hour) AS TIMESTAMP_NTZ) AS day",
            "CAST(trunc(date(hour), 'month') AS TIMESTAMP_NTZ) AS month",
            "readings",
            unpivot_expr(
                "room", ROOMS, **{name: f"{name}_{{}}" for name in agg_templates}
            ),
        )
    )
    grains = ("hour", "day", "month")
    grouping_sets = [
        [grain, "room", *home_keys]
        for grain in grains
        for home_keys in (["home_id"], [])
    ]
    rollup_exprs = {
        "readings": "sum(readings)",
        "avg_temp": "try_divide(sum(temp_sum), sum(temp_count))",
        "min_temp": "min(temp_min)",
        "max_temp": "max(temp_max)",
        "avg_humidity": "try_divide(sum(humidity_sum), sum(humidity_count))",
        "max_air": "max(air_max)",
    }
    return (
        hourly.groupingSets(grouping_sets, *grains, "room", "home_id")
        .agg(
            *exprs(
                *(f"{agg_expr} AS {name}" for name, agg_expr in rollup_exprs.items())
            )
        )
        .selectExpr(
            "CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'month' END AS grain",
            "coalesce(hour, day, month) AS period_start",
            "home_id",
            "room",
            *rollup_exprs,
        )
    )


@job
def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each room by hour, day and month, per home and across all homes (null `home_id`)."""
    return roll_up_temperatures(read_readings(spark, data_dir))


def compute_outdoor_correlations(
    readings: DataFrame, max_lag_hours: int = 6, min_pairs: int = 12
) -> DataFrame:
    """Correlate (Pearson) each indoor room's hourly mean with the outdoor mean at lags of 0 to `max_lag_hours`."""
    hourly = compute_hourly_means(
        readings, {room: valid_temperature_sql(f"temperature_{room}") for room in ROOMS}
    )
    outdoor_lags = ", ".join(
        lag_hours_sql("exterieur", lag) for lag in range(max_lag_hours + 1)
    )
    pairs = (
        with_columns(hourly, outdoor_lags=f"array({outdoor_lags})")
        .selectExpr(
            "home_id", "outdoor_lags", unpivot_expr("room", INDOOR_ROOMS, indoor="{}")
        )
        .selectExpr(
            "home_id",
            "room",
            "indoor",
            "posexplode(outdoor_lags) AS (lag_hours, outdoor)",
        )
        .filter("indoor IS NOT NULL AND outdoor IS NOT NULL")
    )
    return (
        pairs.groupBy("home_id", "room", "lag_hours")
        .agg(
            *exprs(
                "count(*) AS pairs", f"{safe_corr('indoor', 'outdoor')} AS correlation"
            )
        )
        .filter(f"pairs >= {min_pairs}")
    )


@job
def outdoor_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between each indoor room's temperature and the outdoor temperature."""
    return compute_outdoor_correlations(read_readings(spark, data_dir))
