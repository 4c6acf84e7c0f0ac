"""Edge-case tests for each job, with hand-calculated expected results. All test data is synthetic."""

import json
from datetime import date, datetime

import pytest

from gaugeworks.plans.metrics.samples import CPU_METRIC, MEMORY_METRIC
from gaugeworks.registry import get_all_jobs
from gaugeworks.schemas import SENSOR_FIELDS
from gaugeworks.workspace import Workspace
from tests.support import INF, NAN, assert_same_rows, at, collect_sorted_tuples

JOBS = get_all_jobs()
GIB = 2**30


@pytest.fixture
def run(spark, data):
    def run_job(job_name, options=None, **tables):
        for table, rows in tables.items():
            data.add(table, rows)
        return JOBS[job_name](spark, data.path, **(options or {}))

    return run_job


def make_series(metric, container_name, values, **labels):
    """Build the sample rows of one time series from a mapping of time offsets in seconds to values."""
    labels = {
        "container_name": container_name,
        "metric": metric,
        "host": "a",
        "cgroup": "/1",
    } | labels
    return [
        labels | {"ts": at(seconds), "sample_value": value}
        for seconds, value in values.items()
    ]


def readings(*rows):
    """Build sensor reading rows for one home from (seconds, measurements) pairs."""
    return [
        {
            "reading_id": reading_id,
            "home_id": 1,
            "ts": None if seconds is None else at(seconds),
            **measurements,
        }
        for reading_id, (seconds, measurements) in enumerate(rows)
    ]


def message(offset, value=None, **more):
    metadata = {
        "topic": "sensores",
        "partition_id": 0,
        "msg_offset": offset,
        "appended_at": at(offset),
    }
    return metadata | {"home_id": 1, "msg_value": value} | more


def test_selectors_match_full_names_and_treat_null_as_empty(run):
    samples = [
        row
        for name in (None, "", "node-1", "namenode")
        for row in make_series(MEMORY_METRIC, name, {0: NAN, 5: 1})
    ]
    matches = collect_sorted_tuples(
        run("metric_select", metric_samples=samples * 2),
        "selector_no",
        "container_name",
        "samples",
    )
    assert matches == [
        (2, "namenode", 2),
        (2, "node-1", 2),
        (3, "", 2),
        (3, "node-1", 2),
        (3, None, 2),
    ]


def test_scrape_gap_threshold_is_one_and_a_half_intervals_and_missed_scrapes_round_half_up(
    run,
):
    samples = make_series(
        "any", None, dict.fromkeys([0, 7.4, 14.9, 27.4, 327.4, 627.5], 1)
    )
    gaps = collect_sorted_tuples(
        run("scrape_gaps", metric_samples=samples),
        "gap_start",
        "missed_scrapes",
        "beyond_lookback",
    )
    assert gaps == [
        (at(7.4), 1, False),
        (at(14.9), 2, False),
        (at(27.4), 59, False),
        (at(327.4), 59, True),
    ]


def test_memory_alert_requires_five_full_minutes_strictly_above_threshold(run):
    samples = make_series(
        MEMORY_METRIC, "fires", {0: GIB + 1, 200: GIB + 9, 301: GIB, 600: 0}
    )
    samples += make_series(MEMORY_METRIC, "short", {0: GIB + 1, 300: GIB})
    assert collect_sorted_tuples(run("memory_alerts", metric_samples=samples)) == [
        ("fires", at(0), at(300), at(300), GIB + 9)
    ]


def test_growth_trend_requires_twelve_distinct_timestamps_and_has_zero_slope_for_constant_values(
    run,
):
    samples = make_series(
        MEMORY_METRIC, "leaks", {5 * n: 100 + 15 * n for n in range(12)}
    )
    samples += make_series(MEMORY_METRIC, "flat", dict.fromkeys(range(12), 0.1))
    samples += make_series(MEMORY_METRIC, "young", dict.fromkeys(range(11), 1)) * 2
    trends_df = run("memory_growth_trend", metric_samples=samples).drop(
        "host", "cgroup"
    )
    assert_same_rows(
        collect_sorted_tuples(trends_df),
        [("flat", 12, 0.0, None), ("leaks", 12, 3.0, 1.0)],
    )


def test_container_lifetimes_sharing_an_endpoint_count_as_concurrent(run):
    lifetimes = {"a": (0, 10), "b": (10, 20), "c": (20, 900), "": (0, 900)}
    samples = [
        row
        for name, lifetime in lifetimes.items()
        for row in make_series("any", name, dict.fromkeys(lifetime, NAN))
    ]
    assert collect_sorted_tuples(
        run("container_concurrency", metric_samples=samples)
    ) == [("a", 3, 2, at(10))]


def test_usage_comparison_handles_counter_resets_and_resamples_memory_by_minute(run):
    samples = make_series(CPU_METRIC, "a", {0: 10, 60: 14, 120: 2}) + make_series(
        CPU_METRIC, "b", {0: 1, 60: 3}
    )
    samples += make_series(MEMORY_METRIC, "a", {0: 100, 61: 400})
    assert collect_sorted_tuples(
        run("container_usage_compare", metric_samples=samples)
    ) == [
        ("a", 6, 0.75, 200, 400),
        ("b", 2, 0.25, None, None),
    ]


def test_cpu_ranking_assigns_usage_to_window_of_later_sample_and_breaks_ties_by_name(
    run,
):
    cpu_seconds = {"g": 9, "f": 1 + 1e-9, "e": 1, "d": 1, "c": 1, "B": 1}
    samples = [
        row
        for name, seconds in cpu_seconds.items()
        for row in make_series(CPU_METRIC, name, {299: 0, 300: seconds})
    ]
    ranks = collect_sorted_tuples(
        run("top_cpu_containers", metric_samples=samples).drop("cpu_seconds")
    )
    assert ranks == [
        (at(300), rank, name) for rank, name in enumerate("gBcde", start=1)
    ]


def test_counter_reset_is_detected_on_strict_decrease_in_any_series(run):
    samples = make_series(
        CPU_METRIC, "a", {0: 5, 5: 5, 10: 1, 15: NAN, 9000.5: 0}, cpu="0"
    )
    samples += make_series(CPU_METRIC, "a", {0: 5, 10: 4})
    resets_df = run("counter_resets", metric_samples=samples).drop(
        "container_name", "host", "cgroup"
    )
    assert collect_sorted_tuples(resets_df) == [
        (at(10), 2, None),
        (at(9000.5), 1, 8990.5),
    ]


def test_rollup_averages_raw_readings_not_hourly_means(run):
    temperatures = {0: 10, 1: 20, 3600: 60, 3601: INF}
    rows = readings(
        *(
            (seconds, {"temperature_salon": value})
            for seconds, value in temperatures.items()
        )
    )
    rollup_df = run("climate_rollup", sensor_readings=rows).filter(
        "room = 'salon' AND home_id IS NULL"
    )
    assert collect_sorted_tuples(
        rollup_df, "grain", "period_start", "readings", "avg_temp", "max_temp"
    ) == [
        ("day", datetime(2025, 3, 9), 4, 30, 60),
        ("hour", at(0), 2, 15, 20),
        ("hour", at(3600), 2, 60, 60),
        ("month", datetime(2025, 3, 1), 4, 30, 60),
    ]


def test_room_lagging_outdoor_temperature_by_two_hours_correlates_perfectly_at_that_lag(
    run,
):
    outdoor_temps = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7]
    hourly_temps = (
        {
            "temperature_exterieur": outdoor_temps[hour],
            "temperature_salon": outdoor_temps[hour - 2],
            "temperature_bureau": 20,
        }
        for hour in range(14)
    )
    lags_df = run(
        "outdoor_lag_correlation",
        sensor_readings=readings(*zip(range(0, 86_400, 3600), hourly_temps)),
    )
    assert_same_rows(
        collect_sorted_tuples(lags_df.filter("lag_hours >= 2")),
        [(1, "bureau", 2, 12, None), (1, "salon", 2, 12, 1.0)],
    )


def test_humidity_baseline_lookback_is_one_to_two_hours_inclusive(run):
    humidities = [(0, 10), (0, 40), (3599, NAN), (3600, 20), (10_800, 30), (18_001, 90)]
    rows = readings(
        *((seconds, {"humidity_salon": humidity}) for seconds, humidity in humidities)
    )
    changes = collect_sorted_tuples(
        run("humidity_changes_by_time", sensor_readings=rows),
        "ts",
        "baseline_ts",
        "relative_change",
    )
    assert changes == [(at(3600), at(0), 0.5), (at(10_800), at(3600), -0.5)]


def test_measure_jumps_handle_negative_baselines_and_skip_zero_baselines(run):
    baseline = {"temperature_salon": -4, "air_salon": 0, "humidity_salon": 50}
    current = {"temperature_salon": 2, "air_salon": 9, "humidity_salon": 45}
    rows = readings((0, baseline), (1, {}), (1, {}), (None, {}), (2, {}), (3, current))
    assert collect_sorted_tuples(run("measure_jumps", sensor_readings=rows)) == [
        (5, "temperature_salon", 1, at(3), -4, 2, 1.5)
    ]


def test_worst_air_days_break_ties_by_date_then_time_then_room(run):
    rows = [(86_400 * day + 9, {"air_salon": 7}) for day in range(6)]
    rows += [
        (5, {"air_exterieur": 7, "air_chambre": 7, "air_salon": INF}),
        (None, {"air_salon": 99}),
    ]
    days = collect_sorted_tuples(run("worst_air_days", sensor_readings=readings(*rows)))
    assert days[0] == (1, 1, date(2025, 3, 9), 7, at(5), "chambre")
    assert [day[2].day for day in days] == [9, 10, 11, 12, 13]


def test_outage_requires_more_than_one_hour_without_finite_values(run):
    finite = {"air_salon": 1}
    non_finite = {"air_salon": NAN}
    rows = readings(
        (0, finite), (3600, {"humidity_salon": 0}), (5000, non_finite), (7200.5, finite)
    )
    assert collect_sorted_tuples(run("sensor_outages", sensor_readings=rows)) == [
        (1, "salon", at(3600), at(7200.5), 3600.5)
    ]


def test_quality_profile_counts_invalid_values_and_summarizes_finite_values(run):
    rows = readings(
        *((None, {"air_salon": value}) for value in (0, 4, None, NAN, -INF))
    )
    profile_df = run("sensor_quality_profile", sensor_readings=rows).filter(
        "measure_name IN ('air_salon', 'air_bureau')"
    )
    assert collect_sorted_tuples(profile_df) == [
        (1, "air_bureau", 5, 5, 0, 0, *[None] * 4),
        (1, "air_salon", 5, 1, 2, 1, 0, 4, 2, 2),
    ]


def test_reconciliation_counts_resent_files_but_deduplicates_redelivered_messages(run):
    csv_text = f"{','.join(SENSOR_FIELDS)}\n{at(0)}\nnot a time\n"
    files = [
        {"file_id": file_id, "home_id": 1, "csv_text": csv_text} for file_id in range(3)
    ]
    messages = [
        message(seconds, json.dumps({"timestamp": f"{at(seconds)}.0"}))
        for seconds in (0, 0, 1)
    ]
    daily_counts_df = run(
        "csv_topic_reconcile", sensor_files=files, topic_messages=messages
    )
    assert collect_sorted_tuples(daily_counts_df) == [(1, date(2025, 3, 9), 1, 2, 1)]


def test_message_count_reports_size_in_bytes_and_includes_empty_topics(run):
    messages = [message(0, "é", msg_key="")] * 2 + [message(1)]
    counts_df = run("message_count", topic_messages=messages)
    assert collect_sorted_tuples(counts_df) == [
        ("sensores", 3, 2, 1, 2),
        ("test_topic", 0, 0, 0, 0),
    ]


def test_field_census_uses_last_value_of_duplicate_top_level_key(run):
    messages = [
        message(0, '{"a": 1, "a": "1", "A": {"b": null}}'),
        *[message(5, '{"a": ""}')] * 2,
        message(6, "[1]"),
    ]
    assert collect_sorted_tuples(
        run("message_field_census", topic_messages=messages).drop("topic")
    ) == [
        ("A", "object", 1, at(0), at(0)),
        ("a", "string", 2, at(0), at(5)),
    ]


def test_offset_audit_reports_missing_offsets_and_redeliveries(run):
    ranges_df = run(
        "topic_offset_audit", topic_messages=map(message, [9, 4, 5, 5, 5, 3])
    )
    assert collect_sorted_tuples(ranges_df) == [
        ("sensores", 0, 3, 5, 2, None),
        ("sensores", 0, 9, 9, 0, 3),
    ]


def test_publishes_one_message_per_user_row_with_non_null_id(run):
    users = [{"user_id": 1, "nombre": 'Ñ"\n'}] * 2 + [
        {"user_id": -2},
        {"nombre": "no id"},
    ]
    assert collect_sorted_tuples(run("topic_publish_keyed", shop_users=users)) == [
        ("mensaje_-2", "¡Mensaje -2 desde !", 3),
        *[("mensaje_1", '¡Mensaje 1 desde Ñ"\n!', 3)] * 2,
    ]


def test_rows_serialize_to_single_line_json_preserving_field_order_and_nulls(run):
    user = {"user_id": 2**40, "nombre": ' a\\"\n😀', "email": None, "batch_no": 1}
    ((*values, json_text),) = collect_sorted_tuples(
        run("rows_to_json", shop_users=[user])
    )
    assert values == list(user.values()) and "\n" not in json_text
    assert list(json.loads(json_text).items()) == list(user.items())


def test_download_changes_skip_failures_and_compare_bytes(run):
    responses = [
        (200, b""),
        (299, b"\xff"),
        (300, b"moved"),
        (200, b"\xff"),
        (200, None),
        (200, b"\xfe"),
        (200, b""),
    ]
    downloads = [
        {
            "download_id": download_id,
            "uri": "u",
            "fetched_at": at(0),
            "http_status": status,
            "payload": payload,
        }
        for download_id, (status, payload) in enumerate(responses)
    ]
    assert collect_sorted_tuples(
        run("download_changes", downloads=downloads).drop("uri")
    ) == [
        (0, None, "first", None),
        (1, 0, "appended", 1),
        (3, 1, "same", 0),
        (5, 3, "rewritten", 0),
        (6, 5, "rewritten", -1),
    ]


def test_instant_export_json_matches_instant_query_and_allows_empty_results(
    spark, run, tmp_path
):
    samples = make_series(MEMORY_METRIC, 'say "é"', {0: 1e22}) + make_series(
        MEMORY_METRIC, "web", {0.25: 2.5}
    )
    export_df = run(
        "metric_instant_export",
        {"workspace": Workspace.at(spark, str(tmp_path))},
        metric_samples=samples,
    )
    assert collect_sorted_tuples(
        export_df, "container_name", "eval_ts", "usage_value"
    ) == collect_sorted_tuples(run("memory_usage_instant"))
    expected_values = {'say "é"': "1" + "0" * 22, "web": "2.5"}
    documents = [
        {"metric": {"name": name}, "value": [1741485600.25, value]}
        for name, value in expected_values.items()
    ]
    assert [
        json.loads(json_text)
        for (json_text,) in collect_sorted_tuples(export_df, "json_text")
    ] == documents
    for usage_kind, expected in (("cpu", []), ("memory", documents)):
        response = json.loads(
            (tmp_path / f"exports/instant/{usage_kind}.json").read_bytes()
        )
        assert response == {
            "status": "success",
            "data": {"resultType": "vector", "result": expected},
        }


def test_exported_cpu_usage_matches_instant_query(spark, awkward):
    export_df = JOBS["metric_instant_export"](spark, awkward, at=at(3600)).filter(
        "usage_kind = 'cpu'"
    )
    documents = [
        json.loads(json_text)
        for (json_text,) in collect_sorted_tuples(export_df, "json_text")
    ]
    expected = collect_sorted_tuples(
        JOBS["cpu_usage_instant"](spark, awkward, at(3600)).drop("eval_ts")
    )
    assert expected
    assert_same_rows(
        [
            (document["metric"]["name"], float(document["value"][1]))
            for document in documents
        ],
        expected,
    )
