"""Test sensor reports on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from gaugeworks.plans.sensors import air, changes, health, series, temperature
from tests.support import INF, NAN, at, collect_sorted_tuples


@pytest.fixture
def run(spark, data):
    """Run a job on one home's readings, given as offsets in seconds from 02:00 and one list of values per measure."""

    def run_job(job, offsets, **measures):
        rows = [
            {
                "reading_id": i,
                "home_id": 1,
                "ts": None if offset is None else at(offset),
                "landed_at": at(0),
            }
            | {measure: values[i] for measure, values in measures.items()}
            for i, offset in enumerate(offsets)
        ]
        data.add("sensor_readings", rows)
        return job(spark, data.path)

    return run_job


def test_daily_means_ignore_non_finite_values_and_are_sorted_by_date(run):
    report_df = run(
        temperature.daily_avg_temperature,
        [90_000, 0, 0, 5, None],
        temperature_salon=[NAN, 20, 23, INF, 7],
    )
    rows = [(row.record_date, row.avg_temp_salon) for row in report_df.collect()]
    assert rows == [(None, 7), (date(2025, 3, 9), 21.5), (date(2025, 3, 10), None)]


def test_humidity_threshold_uses_double_precision(run):
    humidities = [50, 50, 0, None, 55, 45, 40, 40, 27.5, 90]
    changes_df = run(changes.humidity_changes, range(10), humidity_salon=humidities)
    assert collect_sorted_tuples(changes_df, "reading_id", "change_salon") == [
        (4, -0.10000000000000009),
        (8, 0.5),
        (9, -1),
    ]


def test_lagged_null_is_not_replaced_by_current_value(run):
    lagged_df = run(
        changes.lag_self_default, range(6), humidity_salon=[None, 2, 3, 4, 5, 6]
    )
    assert [
        value
        for _, value in collect_sorted_tuples(
            lagged_df, "reading_id", "previous_humidity_salon"
        )
    ] == [None, 2, 3, 4, None, 2]


def test_worst_air_ranks_first_and_incomplete_readings_last(run):
    other_measures = {
        f"air_{room}": [1] * 5 for room in ("chambre", "bureau", "exterieur")
    }
    report_df = run(
        air.worst_air_quality,
        [0, None, 9, 5, 0],
        air_salon=[NAN, 900, 900, 900, 2000],
        **other_measures,
    )
    assert [(row.air_rank, row.reading_id) for row in report_df.collect()] == [
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
        (5, 0),
    ]


def test_greatest_with_and_without_nulls(run):
    result_df = run(
        air.row_greatest,
        [0, 0],
        air_salon=[1, None],
        air_bureau=[3, NAN],
        air_exterieur=[3, None],
    )
    assert collect_sorted_tuples(result_df) == [
        (0, None, 3, "bureau"),
        (1, None, None, None),
    ]


def test_episodes_end_on_good_air_or_gap_over_one_hour(run):
    episodes_df = run(
        air.poor_air_episodes,
        [0, 0, 3600, 7201, 7202, 7203],
        air_salon=[900, 1100, 1300, 1200, 1000, 1001],
    )
    expected = [(at(0), 2, 1200), (at(7201), 1, 1200), (at(7203), 1, 1001)]
    assert (
        collect_sorted_tuples(episodes_df, "start_ts", "points", "mean_air") == expected
    )


def test_resampling_interpolates_short_gaps_only(run):
    resampled_df = run(
        series.sensor_resample_fill,
        [450, 450, 2250, 27_000],
        temperature_salon=[9, 11, 14, 30],
    )
    assert collect_sorted_tuples(resampled_df, "grid_ts", "temperature_salon") == [
        (at(900), 11),
        (at(1800), 13),
        (at(27_000), 30),
    ]


def test_resampling_skips_readings_without_valid_values(run):
    assert run(
        series.sensor_resample_fill, [0, 900], temperature_salon=[None, NAN]
    ).isEmpty()


def test_time_weighted_average_splits_intervals_at_midnight(run):
    midnight = 22 * 3600
    offsets = [midnight - 1200, midnight - 1200, midnight - 300]
    daily_df = run(
        temperature.time_weighted_temperature, offsets, temperature_salon=[99, 10, 30]
    )
    assert collect_sorted_tuples(daily_df, "covered_seconds", "avg_temp") == [
        (1200, 15),
        (3300, 30),
    ]


@pytest.mark.parametrize(("dry_after", "expected"), [(86_400, 86_400), (86_401, None)])
def test_humidity_recovery_lookahead_is_exactly_one_day(run, dry_after, expected):
    recovery_df = run(
        changes.humidity_recovery,
        [-4, -3, -2, -1, 0, 0, dry_after],
        humidity_salon=[50] * 4 + [70, 50, 50],
    )
    assert collect_sorted_tuples(recovery_df, "reading_id", "recovery_seconds") == [
        (4, expected)
    ]


def test_missing_value_ends_stuck_sensor_run(run):
    runs_df = run(
        health.stuck_sensor_runs,
        range(36),
        air_salon=[5] * 11 + [NAN] + [5] * 12 + [6] * 12,
    )
    assert collect_sorted_tuples(
        runs_df, "first_reading_id", "readings", "stuck_value"
    ) == [(12, 12, 5), (24, 12, 6)]
