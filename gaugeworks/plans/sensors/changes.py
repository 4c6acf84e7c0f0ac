"""Detection of sudden changes by comparing each reading with an earlier one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import unpivot_expr, with_columns
from gaugeworks.functions.numbers import any_abs_exceeds, relative_change
from gaugeworks.functions.times import DAY, HOUR, SECOND, from_micros, to_micros
from gaugeworks.operators.crossing import with_first_at_or_below
from gaugeworks.operators.ordered import Running, with_lag, with_running_aggregates
from gaugeworks.plans.sensors.readings import (
    TIME_ORDER,
    read_readings,
    clean_timestamped_readings,
)
from gaugeworks.registry import job
from gaugeworks.schemas import HUMIDITIES, INDOOR_ROOMS, MEASURES, ROOMS

LAG_READINGS = 4
JUMP_THRESHOLD = 0.1


def with_lagged_values(
    readings: DataFrame,
    measures: Sequence[str],
    lag: int = LAG_READINGS,
    keys: Sequence[str] = ("home_id",),
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Add `previous_<measure>` from `lag` rows earlier to timestamped readings. The first rows use their own value."""
    return with_lag(
        clean_timestamped_readings(readings, measures),
        keys,
        order,
        measures,
        lag,
        default_to_own=True,
    )


@job
def lag_self_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's humidities lagged by four rows, ordered by time globally across all homes."""
    lagged = with_lagged_values(read_readings(spark, data_dir), HUMIDITIES, keys=())
    return lagged.select(
        "reading_id", "ts", *(f"previous_{humidity}" for humidity in HUMIDITIES)
    )


def compute_humidity_changes(
    readings: DataFrame, lag: int = LAG_READINGS, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Compute `change_<room>`, the relative humidity change from `lag` readings earlier, per timestamped reading."""
    change_exprs = (
        f"{relative_change(f'humidity_{room}', f'previous_humidity_{room}')} AS change_{room}"
        for room in ROOMS
    )
    lagged = with_lagged_values(readings, HUMIDITIES, lag, order=order)
    return lagged.selectExpr("reading_id", "home_id", "ts", *change_exprs)


@job
def humidity_relative_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's relative humidity change from four readings earlier, to help choose a threshold."""
    return compute_humidity_changes(read_readings(spark, data_dir))


def humidity_jumps(
    readings: DataFrame,
    lag: int = LAG_READINGS,
    threshold: float = JUMP_THRESHOLD,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Filter `compute_humidity_changes` to rows where any room's change strictly exceeds `threshold` in magnitude."""
    return compute_humidity_changes(readings, lag, order).filter(
        any_abs_exceeds((f"change_{room}" for room in ROOMS), threshold)
    )


@job
def humidity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings where any room's humidity changed by more than 10 percent from four readings earlier."""
    return humidity_jumps(read_readings(spark, data_dir))


def detect_jumps(
    readings: DataFrame, lag: int = LAG_READINGS, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return one row per reading and measure whose relative change strictly exceeds `threshold` in magnitude."""
    unpivot_sql = unpivot_expr(
        "measure_name", MEASURES, earlier_value="previous_{}", current_value="{}"
    )
    change_sql = (
        f"{relative_change('current_value', 'earlier_value')} AS relative_change"
    )
    return (
        with_lagged_values(readings, MEASURES, lag)
        .selectExpr("reading_id", "home_id", "ts", unpivot_sql)
        .selectExpr(
            "reading_id",
            "measure_name",
            "home_id",
            "ts",
            "earlier_value",
            "current_value",
            change_sql,
        )
        .filter(any_abs_exceeds(["relative_change"], threshold))
    )


@job
def measure_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change of more than 10 percent from four readings earlier in any of the twelve measures."""
    return detect_jumps(read_readings(spark, data_dir))


def detect_humidity_jumps_asof(
    readings: DataFrame,
    min_age: int = HOUR,
    max_age: int = 2 * HOUR,
    threshold: float = JUMP_THRESHOLD,
) -> DataFrame:
    """Detect jumps relative to the room's latest humidity that is `min_age` to `max_age` microseconds old.

    This as-of lookup avoids a join by emitting each reading twice: as a probe row at its own timestamp,
    and as a candidate baseline `min_age` later.
    """
    events = with_columns(
        clean_timestamped_readings(readings, HUMIDITIES), at=to_micros("ts")
    ).selectExpr("*", f"stack(2, at, true, at + {min_age}, false) AS (place, asks)")
    baseline_aggs = {}
    for room in ROOMS:
        is_baseline = f"NOT asks AND humidity_{room} IS NOT NULL"
        baseline_aggs[f"baseline_{room}"] = Running.latest(
            f"if({is_baseline}, humidity_{room}, NULL)"
        )
        baseline_aggs[f"baseline_at_{room}"] = Running.highest(
            f"if({is_baseline}, at, NULL)"
        )
    change_sql = relative_change("humidity_{}", "baseline_{}")
    return (
        with_running_aggregates(
            events, ["home_id"], ["place", "asks", "reading_id"], baseline_aggs
        )
        .filter("asks")
        .selectExpr(
            "*",
            unpivot_expr(
                "room", ROOMS, baseline_at="baseline_at_{}", relative_change=change_sql
            ),
        )
        .filter(
            f"at - baseline_at <= {max_age} AND {any_abs_exceeds(['relative_change'], threshold)}"
        )
        .selectExpr(
            "reading_id",
            "room",
            "home_id",
            "ts",
            f"{from_micros('baseline_at')} AS baseline_ts",
            "relative_change",
        )
    )


@job
def humidity_changes_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find humidity changes of more than 10 percent from an hour earlier, regardless of a home's sampling rate."""
    return detect_humidity_jumps_asof(read_readings(spark, data_dir))


def compute_drying_times(
    readings: DataFrame, horizon: int = DAY, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Find when humidity first returned to its baseline after each indoor spike, or null if not within `horizon`."""
    indoor_columns = [f"humidity_{room}" for room in INDOOR_ROOMS]
    spikes = (
        with_lagged_values(readings, indoor_columns)
        .selectExpr(
            "*",
            unpivot_expr(
                "room",
                INDOOR_ROOMS,
                humidity="humidity_{}",
                level="previous_humidity_{}",
            ),
        )
        .filter(f"level > 0 AND {relative_change('humidity', 'level')} < -{threshold}D")
        .selectExpr(
            "reading_id", "room", "home_id", "level", f"{to_micros('ts')} AS after"
        )
    )
    points = (
        with_columns(
            clean_timestamped_readings(readings, indoor_columns), at=to_micros("ts")
        )
        .selectExpr(
            "home_id",
            "at",
            "reading_id AS point_id",
            unpivot_expr("room", INDOOR_ROOMS, value="humidity_{}"),
        )
        .filter("value IS NOT NULL")
    )
    recoveries = with_first_at_or_below(spikes, points, ["home_id", "room"])
    return with_columns(
        recoveries, found_at=f"if(found_at <= after + {horizon}, found_at, NULL)"
    ).selectExpr(
        "reading_id",
        "room",
        "home_id",
        f"{from_micros('after')} AS ts",
        "level AS baseline",
        f"{from_micros('found_at')} AS recovered_ts",
        f"(found_at - after) / {SECOND}D AS recovery_seconds",
    )


@job
def humidity_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each indoor room takes to dry after a sudden rise in humidity."""
    return compute_drying_times(read_readings(spark, data_dir))
