"""Air quality reports. Higher values indicate worse air quality."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, quoted, unpivot_expr, with_columns
from gaugeworks.functions.numbers import floor_div, strict_greatest
from gaugeworks.functions.times import HOUR, from_micros, to_micros
from gaugeworks.operators.ordered import (
    Running,
    with_row_number,
    with_running_aggregates,
)
from gaugeworks.operators.ranking import top_per_key
from gaugeworks.operators.spans import merge_spans
from gaugeworks.plans.sensors.readings import (
    clean_readings,
    read_readings,
    clean_timestamped_readings,
)
from gaugeworks.registry import job
from gaugeworks.schemas import AIR_MEASURES, ROOMS

_MAX_AIR_SQL = f"greatest({', '.join(AIR_MEASURES)})"
_WORST_ROOM_NO_SQL = (
    f"int(array_position(array({', '.join(AIR_MEASURES)}), {_MAX_AIR_SQL}))"
)


def _room_name_sql(room_no: str) -> str:
    return f"elt({room_no}, {', '.join(map(quoted, ROOMS))})"


def ranked_by_air(readings: DataFrame) -> DataFrame:
    """Return all readings in rank order with `max_air_quality` (null if any room is missing) and `air_rank`."""
    scored = with_columns(
        clean_readings(readings, AIR_MEASURES),
        max_air_quality=strict_greatest(AIR_MEASURES),
    )
    sort_keys = [
        "nvl(-max_air_quality, float('inf'))",
        "ts IS NULL",
        "ts",
        "reading_id",
    ]
    return with_row_number(scored, [], sort_keys, "air_rank").select(
        "air_rank", *scored.columns
    )


@job
def worst_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank readings by their highest air value across rooms, worst first, breaking ties by timestamp and then ID."""
    return ranked_by_air(read_readings(spark, data_dir))


def find_worst_rooms(readings: DataFrame) -> DataFrame:
    """Return each reading's `max_strict` (propagates nulls), `max_present` (skips nulls) and first room at that max."""
    return clean_readings(readings, AIR_MEASURES).selectExpr(
        "reading_id",
        f"{strict_greatest(AIR_MEASURES)} AS max_strict",
        f"{_MAX_AIR_SQL} AS max_present",
        f"{_room_name_sql(_WORST_ROOM_NO_SQL)} AS worst_room",
    )


@job
def row_greatest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's highest air value, with and without skipping nulls, and identify the room."""
    return find_worst_rooms(read_readings(spark, data_dir))


def find_worst_days(readings: DataFrame, num_days: int = 5) -> DataFrame:
    """Return each home's top `num_days` days by peak air value, with the room and time the peak first occurred."""
    daily_peaks = (
        clean_timestamped_readings(readings, AIR_MEASURES)
        .filter(f"{_MAX_AIR_SQL} IS NOT NULL")
        .groupBy(*exprs("home_id", "date(ts) AS record_date"))
        .agg(
            *exprs(
                f"min(struct(-{_MAX_AIR_SQL} AS negated, ts, {_WORST_ROOM_NO_SQL} AS room_no)) AS peak"
            )
        )
    )
    return top_per_key(
        daily_peaks, ["home_id"], ["peak.negated", "record_date"], num_days, "day_rank"
    ).selectExpr(
        "home_id",
        "day_rank",
        "record_date",
        "-peak.negated AS peak_air",
        "peak.ts AS peak_ts",
        f"{_room_name_sql('peak.room_no')} AS peak_room",
    )


@job
def worst_air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each home's five days with the worst air quality in any room."""
    return find_worst_days(read_readings(spark, data_dir))


def find_episodes_above_limit(
    readings: DataFrame, limit: float = 1000, max_gap: int = HOUR
) -> DataFrame:
    """Find intervals where a room's air value stayed above `limit`, with readings at most `max_gap` microseconds apart.

    Readings with the same timestamp are deduplicated by taking the maximum.
    """
    max_exprs = (f"max({measure}) AS {measure}" for measure in AIR_MEASURES)
    points = (
        clean_timestamped_readings(readings, AIR_MEASURES)
        .groupBy("home_id", "ts")
        .agg(*exprs(*max_exprs))
    )
    # Gaps and islands: exceedances that share the same last in-limit timestamp have no in-limit point between them.
    last_good_aggs = {
        f"good_{room}": Running.highest(f"if(air_{room} <= {limit}, ts, NULL)")
        for room in ROOMS
    }
    exceedances = (
        with_running_aggregates(
            points, ["home_id"], ["ts"], last_good_aggs, spread_like=readings
        )
        .selectExpr(
            "home_id",
            "ts",
            unpivot_expr("room", ROOMS, air="air_{}", last_good="good_{}"),
        )
        .filter(f"air > {limit}")
        .selectExpr("*", f"{to_micros('ts')} AS at")
    )
    group_keys = ["home_id", "room", "last_good"]
    partial_spans = exceedances.groupBy(
        *group_keys, *exprs(floor_div("at", max_gap))
    ).agg(
        *exprs("min(at) AS span_start", "max(at) AS span_end"),
        *exprs("count(*) AS points", "max(air) AS peak_air", "sum(air) AS air_sum"),
    )
    return merge_spans(
        partial_spans,
        group_keys,
        max_gap,
        {"points": "sum", "peak_air": "max", "air_sum": "sum"},
    ).selectExpr(
        "home_id",
        "room",
        f"{from_micros('span_start')} AS start_ts",
        f"{from_micros('span_end')} AS end_ts",
        "points",
        "peak_air",
        "air_sum / points AS mean_air",
    )


@job
def poor_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive air readings above 1000 into episodes per room, with their length and peak."""
    return find_episodes_above_limit(read_readings(spark, data_dir))


def compute_daily_air_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count and approximate p50, p95 and p99 air values per room and day with mergeable sketches."""
    accuracy = int(1 / rank_error)
    percentiles = (
        f"approx_percentile(double({measure}), array(0.5, 0.95, 0.99), {accuracy}) AS {measure}"
        for measure in AIR_MEASURES
    )
    counts = (f"count(air_{room}) AS count_{room}" for room in ROOMS)
    daily_stats = (
        clean_timestamped_readings(readings, AIR_MEASURES)
        .groupBy(*exprs("date(ts) AS record_date"))
        .agg(*exprs(*counts, *percentiles))
    )
    unpivot_sql = unpivot_expr(
        "room",
        ROOMS,
        air_values="count_{}",
        p50="air_{}[0]",
        p95="air_{}[1]",
        p99="air_{}[2]",
    )
    return daily_stats.selectExpr("record_date", unpivot_sql).filter("air_values > 0")


@job
def approx_air_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper percentiles of each room's air values across all homes."""
    return compute_daily_air_percentiles(read_readings(spark, data_dir))
