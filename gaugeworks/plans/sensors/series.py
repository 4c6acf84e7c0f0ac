"""Resampling and smoothing of raw readings into regular time series for reporting."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.numbers import ceil_div, floor_div
from gaugeworks.functions.times import HOUR, MINUTE, from_micros, to_micros
from gaugeworks.operators.moving import centred_means
from gaugeworks.operators.ordered import Running, with_running_aggregates
from gaugeworks.plans.sensors.readings import read_readings, clean_timestamped_readings
from gaugeworks.registry import job
from gaugeworks.schemas import MEASURES


def resample_readings(
    readings: DataFrame,
    interval: int = 15 * MINUTE,
    max_gap: int = 6 * HOUR,
    distinct_times: bool = False,
    whole_homes: bool = False,
) -> DataFrame:
    """Resample each home's measures onto a clock-aligned grid with a spacing of `interval` microseconds.

    Values with the same timestamp are averaged. Each grid timestamp uses an exact match if there is one, or else
    linear interpolation between its neighbours if they are at most `max_gap` apart. Nothing is extrapolated.

    Set `distinct_times` only if timestamps are unique per home; it skips the averaging shuffle. With `whole_homes`,
    each home's output is in one partition and sorted by time, so downstream per-home steps need no shuffle or sort.
    """
    cleaned = with_columns(
        clean_timestamped_readings(readings, MEASURES), at=to_micros("ts")
    )
    mean_exprs = exprs(*(f"avg({measure}) AS {measure}" for measure in MEASURES))
    points = (
        cleaned if distinct_times else cleaned.groupBy("home_id", "at").agg(*mean_exprs)
    )
    previous_values = {
        f"earlier_{measure}": Running.latest(measure) for measure in MEASURES
    }
    previous_times = {
        f"since_{measure}": Running.highest(f"nvl2({measure}, at, NULL)")
        for measure in MEASURES
    }
    with_previous = with_running_aggregates(
        points,
        ["home_id"],
        ["at"],
        previous_values | previous_times,
        spread_like=cleaned,
    )

    # Each point fills the grid timestamps back to the previous non-null value, which may differ per measure.
    # If that value is more than `max_gap` away, the point covers only its own timestamp.
    lookback_exprs = {
        f"reach_{measure}": f"if({measure} IS NOT NULL AND at - since_{measure} <= {max_gap}, at - since_{measure}, 1)"
        for measure in MEASURES
    }
    first_step = ceil_div(f"at - greatest({', '.join(lookback_exprs)}) + 1", interval)
    last_step = floor_div("at", interval)
    step_ranges = with_columns(
        with_columns(with_previous, **lookback_exprs),
        first_step=first_step,
        last_step=last_step,
    )
    grid = with_columns(
        step_ranges,
        step_no="explode(if(first_step <= last_step, sequence(first_step, last_step), NULL))",
    )
    interpolated = with_columns(grid, back=f"at - step_no * {interval}").selectExpr(
        "home_id",
        f"{from_micros(f'step_no * {interval}')} AS grid_ts",
        *(f"{_interpolation_sql(measure)} AS {measure}" for measure in MEASURES),
    )
    return _merge_grid_rows(interpolated, whole_homes).dropna("all", subset=MEASURES)


def _interpolation_sql(measure: str) -> str:
    current = f"double({measure})"
    previous = f"double(earlier_{measure})"
    return f"""CASE
        WHEN back = 0 THEN {current}
        WHEN back < reach_{measure} THEN {current} + ({previous} - {current}) * back / reach_{measure}
    END"""


def _merge_grid_rows(interpolated: DataFrame, whole_homes: bool) -> DataFrame:
    """Merge measures interpolated from different points into one row per home and grid timestamp."""
    if not whole_homes:
        measure_exprs = exprs(*(f"max({measure}) AS {measure}" for measure in MEASURES))
        return interpolated.groupBy("home_id", "grid_ts").agg(*measure_exprs)
    # Unlike an aggregation, a window leaves its rows sorted.
    grid_window = "OVER (PARTITION BY home_id, grid_ts ORDER BY grid_ts)"
    measure_exprs = {measure: f"max({measure}) {grid_window}" for measure in MEASURES}
    merged = with_columns(
        interpolated.repartition("home_id"),
        **measure_exprs,
        fill_no=f"row_number() {grid_window}",
    )
    return merged.filter("fill_no = 1").drop("fill_no")


@job
def sensor_resample_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each home's readings to 15-minute intervals, interpolating gaps of up to six hours."""
    return resample_readings(read_readings(spark, data_dir))


def smooth_readings(
    readings: DataFrame, radius: int = 30 * MINUTE, whole_homes: bool = False
) -> DataFrame:
    """Smooth each home's timestamped readings with a centred moving average spanning `radius` microseconds each way.

    `whole_homes` processes each home in one task. Use it for resampled data, not raw readings, which may be skewed.
    """
    cleaned = clean_timestamped_readings(readings, MEASURES)
    return centred_means(
        cleaned, "home_id", "ts", "reading_id", MEASURES, radius, whole_keys=whole_homes
    )


@job
def sensor_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth every measure with a centred one-hour moving average."""
    return smooth_readings(read_readings(spark, data_dir))
