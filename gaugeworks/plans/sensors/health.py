"""Sensor health and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, unpivot_expr, with_columns
from gaugeworks.functions.numbers import finite_or_null, is_non_constant
from gaugeworks.functions.times import HOUR, SECOND, period_start, seconds_between
from gaugeworks.operators.ordered import Running, with_running_aggregates
from gaugeworks.operators.ranking import top_per_key
from gaugeworks.operators.spans import consecutive_runs
from gaugeworks.plans.sensors.readings import (
    TIME_ORDER,
    read_readings,
    clean_timestamped_readings,
)
from gaugeworks.registry import job
from gaugeworks.schemas import MEASURES, ROOMS


def profile_data_quality(readings: DataFrame) -> DataFrame:
    """Count null, non-finite and zero values, and compute statistics over the finite values, per home and measure."""
    unpivoted = readings.selectExpr(
        "home_id", unpivot_expr("measure_name", MEASURES, raw="{}")
    )
    return (
        with_columns(unpivoted, value=finite_or_null("raw"))
        .groupBy("home_id", "measure_name")
        .agg(
            *exprs(
                "count(*) AS readings",
                "count(*) - count(raw) AS null_values",
                "count(raw) - count(value) AS non_finite",
                "count_if(value = 0) AS zero_values",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "avg(value) AS mean_value",
                f"if(NOT {is_non_constant('value')}, 0, stddev_pop(value)) AS std_value",
            )
        )
    )


@job
def sensor_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sensor of every home: missing values, zeros, range, mean and standard deviation."""
    return profile_data_quality(read_readings(spark, data_dir))


def detect_outages(readings: DataFrame, min_gap: int = HOUR) -> DataFrame:
    """Find gaps longer than `min_gap` microseconds between a room's consecutive readings with any finite value.

    Such a gap cannot fit inside a time bucket of length `min_gap`, so only the first and last timestamps
    of each bucket are compared.
    """
    bound_exprs = [
        f"{agg_func}(nvl2(coalesce(temperature_{room}, humidity_{room}, air_{room}), ts, NULL)) AS {agg_func}_{room}"
        for room in ROOMS
        for agg_func in ("min", "max")
    ]
    periods = (
        clean_timestamped_readings(readings, MEASURES)
        .selectExpr("*", f"{period_start('ts', min_gap)} AS period")
        .groupBy("home_id", "period")
        .agg(*exprs(*bound_exprs))
        .selectExpr(
            "home_id", unpivot_expr("room", ROOMS, first_ts="min_{}", last_ts="max_{}")
        )
        .filter("first_ts IS NOT NULL")
    )
    last_heard_expr = (
        "lag(last_ts) OVER (PARTITION BY home_id, room ORDER BY first_ts) AS last_heard"
    )
    return (
        periods.selectExpr("home_id", "room", last_heard_expr, "first_ts AS next_heard")
        .selectExpr(
            "*", f"{seconds_between('last_heard', 'next_heard')} AS gap_seconds"
        )
        .filter(f"gap_seconds > {min_gap / SECOND}D")
    )


@job
def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a room's sensor reported no data for over an hour."""
    return detect_outages(read_readings(spark, data_dir))


def detect_stuck_runs(readings: DataFrame, min_readings: int = 12) -> DataFrame:
    """Find runs of at least `min_readings` (two or more) consecutive readings in which a measure is constant."""
    with_previous = with_running_aggregates(
        clean_timestamped_readings(readings, MEASURES),
        ["home_id"],
        TIME_ORDER,
        {
            "place": Running.total("1L"),
            "before": Running.latest(f"struct(ts, reading_id, {', '.join(MEASURES)})"),
        },
    )
    repeated_values = with_previous.selectExpr(
        "home_id",
        "place",
        "struct(before.ts AS ts, before.reading_id AS reading_id) AS opener",
        "ts AS last_ts",
        unpivot_expr(
            "measure_name", MEASURES, stuck_value="if({} = before.{}, {}, NULL)"
        ),
    ).filter("stuck_value IS NOT NULL")
    aggregations = {"opener": "min", "last_ts": "max", "stuck_value": "min"}
    return (
        consecutive_runs(
            repeated_values, ["home_id", "measure_name"], "place", aggregations
        )
        .selectExpr(
            "home_id",
            "measure_name",
            "opener.reading_id AS first_reading_id",
            "opener.ts AS first_ts",
            "last_ts",
            "span_end - span_start + 2 AS readings",
            "stuck_value",
        )
        .filter(f"readings >= {min_readings}")
    )


@job
def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report the same value for twelve or more consecutive readings."""
    return detect_stuck_runs(read_readings(spark, data_dir))


def sample_daily_readings(
    readings: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample `sample_size` readings per home and day. The sample depends only on the seed and reading IDs."""
    stratum_keys = ["home_id", "record_date"]
    with_date = with_columns(
        clean_timestamped_readings(readings, []), record_date="date(ts)"
    )
    sampled = top_per_key(
        with_date,
        stratum_keys,
        [f"xxhash64({seed}L, reading_id)", "reading_id"],
        sample_size,
        "draw",
    )
    stratum_sizes = with_date.groupBy(stratum_keys).agg(
        *exprs("count(*) AS stratum_rows")
    )
    row_number_expr = "row_number() OVER (PARTITION BY home_id, record_date ORDER BY reading_id) AS pick_no"
    return sampled.join(stratum_sizes, stratum_keys).selectExpr(
        *stratum_keys, row_number_expr, "stratum_rows", "reading_id", "ts"
    )


@job
def sensor_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic stratified sample of five readings per home and day, so high-volume homes don't dominate."""
    return sample_daily_readings(read_readings(spark, data_dir))
