"""Tests for metric evaluation on small inputs with hand-computed expected results."""

import json
from datetime import datetime, timedelta

import pytest

from gaugeworks.plans.metrics import staleness
from gaugeworks.plans.metrics.downsampling import metric_downsample
from gaugeworks.plans.metrics.lookback import Grid
from gaugeworks.plans.metrics.samples import CPU_METRIC, MEMORY_METRIC
from gaugeworks.plans.metrics.serving import (
    cpu_range_export,
    metric_range_export,
    metric_requests_serve,
)
from gaugeworks.plans.metrics.usage import (
    cpu_usage_instant,
    cpu_usage_range,
    memory_usage_instant,
    memory_usage_range,
)
from tests.awkward import generate_edge_case_tables
from tests.support import NAN, DataFolder, assert_same_rows, at, collect_sorted_tuples


def samples(
    container_name, cgroup, values_by_second, metrics=(CPU_METRIC, MEMORY_METRIC)
):
    labels = {"container_name": container_name, "host": "a", "cgroup": cgroup}
    points = [
        {"ts": at(second), "sample_value": value}
        for second, value in values_by_second.items()
    ]
    return [
        labels | point | {"metric": metric} for metric in metrics for point in points
    ]


def make_range_request(kind, start, end, step_text):
    timestamps = {"asked_at": at(0), "range_start": start, "range_end": end}
    return {
        "request_id": 1,
        "usage_kind": kind,
        "is_instant": False,
        "step_text": step_text,
        **timestamps,
    }


@pytest.fixture
def four_series(data):
    data.add("metric_samples", samples("web", "a", {240: 10, 260: 20, 280: 5, 300: 15}))
    data.add("metric_samples", samples("web", "b", {280: 1, 300: 11}) * 2)
    data.add(
        "metric_samples",
        samples("db", "c", {0: 3, 100: 7}) + samples("", "d", {280: 1, 300: 2}),
    )
    return data.path


def test_rates_handle_counter_resets_and_do_not_extrapolate_below_zero(
    spark, four_series
):
    rate_with_reset = 25 * (60 + 10) / 60 / 300
    rate_extrapolated_to_counter_start = 10 * (20 + 2) / 20 / 300
    expected = pytest.approx(
        100 * (rate_with_reset + rate_extrapolated_to_counter_start)
    )
    assert collect_sorted_tuples(cpu_usage_instant(spark, four_series)) == [
        ("web", at(300), expected)
    ]


def test_lookback_window_excludes_sample_exactly_five_minutes_old(spark, four_series):
    assert collect_sorted_tuples(
        memory_usage_instant(spark, four_series, at(399.5)), "rss_bytes"
    ) == [(7,), (26,)]
    assert collect_sorted_tuples(memory_usage_instant(spark, four_series, at(400))) == [
        ("web", at(400), 26)
    ]


@pytest.mark.parametrize(
    ("kind", "job"), [("cpu", cpu_usage_range), ("memory", memory_usage_range)]
)
@pytest.mark.parametrize("step", [7, 420])
def test_range_query_matches_equivalent_served_request(spark, data, kind, job, step):
    data.add("metric_samples", generate_edge_case_tables()["metric_samples"])
    data.add(
        "metric_requests", [make_range_request(kind, at(3100.5), at(4600), str(step))]
    )
    range_result = job(
        spark, data.path, Grid(at(3100.5), at(4600), timedelta(seconds=step))
    )
    served_result = metric_requests_serve(spark, data.path)
    assert_same_rows(
        collect_sorted_tuples(range_result),
        collect_sorted_tuples(
            served_result, "container_name", "eval_ts", "usage_value"
        ),
    )


def test_huge_range_request_evaluates_only_steps_with_data(spark, data):
    data.add("metric_samples", samples("web", "a", {0: 1}))
    data.add(
        "metric_requests",
        [make_range_request("memory", datetime(1, 1, 1), datetime(9999, 1, 1), "1s")],
    )
    assert metric_requests_serve(spark, data.path).count() == 300


def test_grid_requires_positive_step():
    with pytest.raises(ValueError, match="positive"):
        Grid(at(0), at(60), timedelta(0))


def test_exported_values_are_plain_decimals(spark, data):
    data.add("metric_samples", samples('a "b"', "a", {0: 1.5e22, 60: 2.5e-7}))
    (document,) = (
        json.loads(text)
        for (text,) in collect_sorted_tuples(
            metric_range_export(spark, data.path), "json_text"
        )
    )
    expected_values = [
        [1741485600, "15000000000000000000000"],
        [1741485660, "0.00000025"],
    ]
    assert document == {"metric": {"name": 'a "b"'}, "values": expected_values}


def test_cpu_range_export_round_trips_through_json(spark, awkward):
    documents = [
        json.loads(text)
        for (text,) in collect_sorted_tuples(
            cpu_range_export(spark, awkward), "json_text"
        )
    ]
    points = [
        (
            document["metric"]["name"],
            datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds),
            float(value),
        )
        for document in documents
        for epoch_seconds, value in document["values"]
    ]
    assert_same_rows(points, collect_sorted_tuples(cpu_usage_range(spark, awkward)))


def test_downsampling_rerun_overwrites_periods_and_retains_those_with_expired_samples(
    spark, data, workspace, tmp_path
):
    data.add("metric_samples", samples("web", "a", {0: 1, 300: 2}, [MEMORY_METRIC]))
    metric_downsample(spark, data.path, workspace)
    next_batch = DataFolder(tmp_path / "later")
    next_batch.add(
        "metric_samples", samples("web", "a", {300: 2, 599: 4}, [MEMORY_METRIC])
    )
    summaries = metric_downsample(spark, next_batch.path, workspace)
    assert collect_sorted_tuples(
        summaries, "period_start", "samples", "mean_value"
    ) == [(at(0), 1, 1), (at(300), 2, 3)]


@pytest.mark.parametrize("colliding", [None, "series_id", "host_id"])
def test_staleness_distinguishes_series_and_hosts_despite_hash_collisions(
    spark, data, monkeypatch, colliding
):
    def make_series(host, container_name, cpu, *seconds):
        labels = {
            "container_name": container_name,
            "metric": "x",
            "host": host,
            "cgroup": "x",
            "cpu": cpu,
        }
        return [labels | {"ts": at(second), "sample_value": NAN} for second in seconds]

    if colliding:
        monkeypatch.setitem(staleness._ID_EXPRS, colliding, "0L")
    # Synthetic data: label sets that differ only in which label is null, duplicates, and a row with a null host.
    data.add(
        "metric_samples",
        make_series("x", "x", None, 50, 55, 60, 80) * 2
        + make_series("x", None, "x", 50, 60),
    )
    data.add(
        "metric_samples",
        make_series("x", "", "x", 55)
        + make_series("y", "x", None, 52)
        + make_series(None, "x", None, 0),
    )
    assert collect_sorted_tuples(
        staleness.metric_staleness_markers(spark, data.path).drop("metric", "cgroup")
    ) == [
        ("", "x", "x", at(55), at(60), "vanished", None),
        ("x", "x", None, at(60), at(65), "missed_scrape", at(80)),
        ("x", "y", None, at(52), at(57), "missed_scrape", None),
        (None, "x", "x", at(50), at(55), "vanished", at(60)),
        (None, "x", "x", at(60), at(65), "missed_scrape", None),
    ]
