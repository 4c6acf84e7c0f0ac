"""Tests that compute and storage costs scale with the changed data rather than the existing data."""

import json
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeworks.functions.times import EPOCH, duration_to_micros
from gaugeworks.operators import correlation, crossing, slicing
from gaugeworks.operators.slicing import Cuts
from gaugeworks.plans.metrics.lookback import ExplicitEvaluationTimes
from gaugeworks.plans.metrics.samples import CPU_METRIC, read_samples, get_time_range
from gaugeworks.plans.models.robust import HuberRegression
from gaugeworks.plans.topics.archiving import land_topics, read_landed_lines
from gaugeworks.registry import get_all_jobs
from gaugeworks.sources import inputs
from gaugeworks.sources.topics import open_topic
from gaugeworks.sources.versioned import read_stored_table
from tests.awkward import generate_edge_case_tables
from tests.support import DataFolder, assert_matches_sql, at, collect_sorted_tuples

JOBS = get_all_jobs()


def sample(name, seconds):
    labels = {"container_name": name, "metric": CPU_METRIC, "host": "a", "cgroup": name}
    return labels | {"ts": at(seconds), "sample_value": seconds}


def message(offset, value="{}"):
    metadata = {
        "topic": "sensores",
        "partition_id": 0,
        "msg_offset": offset,
        "appended_at": at(0),
    }
    return metadata | {"home_id": 1, "msg_value": value}


def count_rows_written(spark, job, data, workspace, table, late_row):
    existing_files = set(JOBS[job](spark, data.path, workspace).inputFiles())
    data.add(table, [late_row])
    result = JOBS[job](spark, data.path, workspace)
    assert_matches_sql(JOBS[job], result, data.path)
    return spark.read.parquet(*set(result.inputFiles()) - existing_files).count()


@pytest.mark.parametrize(
    "job", ["stream_cpu_memory_join", "stream_cpu_usage", "stream_container_sessions"]
)
def test_late_sample_writes_only_affected_rows(spark, data, workspace, job):
    data.add(
        "metric_samples",
        [sample(f"name-{n}", 30 * scrape) for n in range(50) for scrape in range(30)],
    )
    assert (
        count_rows_written(
            spark, job, data, workspace, "metric_samples", sample("name-7", 100)
        )
        <= 5
    )


def test_single_user_upsert_writes_one_row(spark, data, workspace):
    data.add(
        "shop_users", [{"user_id": user_id, "batch_no": 1} for user_id in range(500)]
    )
    updated_user = {"user_id": 7, "batch_no": 2}
    assert (
        count_rows_written(
            spark, "user_table_upsert", data, workspace, "shop_users", updated_user
        )
        == 1
    )


def test_seen_offsets_are_stored_as_contiguous_ranges(spark, data, workspace):
    for offsets in (
        [*range(70_000), *range(70_001, 90_000), 99_000],
        [5, 70_000, 99_000],
    ):
        data.add("topic_messages", map(message, offsets))
        lines = JOBS["topic_land_files"](spark, data.path, workspace)
    assert lines.count() == 90_001
    ranges = read_stored_table(workspace, "seen_offsets/topics")
    assert collect_sorted_tuples(ranges, "span_start", "span_end") == [
        (0, 89_999),
        (99_000, 99_000),
    ]


def test_topic_without_redelivery_stores_no_dedup_state(spark, workspace):
    topic = open_topic(workspace, "news")
    topic.publish(
        spark.sql("SELECT 1 AS home_id, 'key' AS msg_key, 'hello' AS msg_value")
    )
    land_topics(topic, workspace)
    assert collect_sorted_tuples(
        read_landed_lines(workspace), "topic", "line_text"
    ) == [("news", "hello")]
    with pytest.raises(FileNotFoundError):
        read_stored_table(workspace, "seen_offsets/topics")


def test_message_arriving_weeks_late_retracts_reported_change(spark, data, workspace):
    def make_humidity_message(day, value):
        return message(
            day,
            json.dumps({"timestamp": str(at(86_400 * day)), "humidity_salon": value}),
        )

    job = JOBS["stream_topic_to_reports"]
    data.add(
        "topic_messages",
        [
            make_humidity_message(0, 100),
            *(make_humidity_message(day, 50) for day in (10, 20, 30, 40, 50)),
        ],
    )
    assert collect_sorted_tuples(
        job(spark, data.path, workspace).filter("change_salon > 0"), "msg_offset"
    ) == [(40,)]
    data.add("topic_messages", [make_humidity_message(15, 50)])
    assert collect_sorted_tuples(
        job(spark, data.path, workspace).filter("change_salon > 0"), "msg_offset"
    ) == [(30,)]


def test_line_history_needs_old_snapshots_only_for_out_of_order_downloads(
    spark, data, workspace, tmp_path
):
    job = JOBS["download_line_history"]
    downloads = sorted(
        generate_edge_case_tables()["downloads"],
        key=lambda row: (row["fetched_at"], row["download_id"]),
    )
    for batch_index, batch in enumerate((downloads[:290], downloads[300:])):
        incremental_data = DataFolder(tmp_path / f"load-{batch_index}")
        incremental_data.add("downloads", batch)
        data.add("downloads", batch)
        history = job(spark, incremental_data.path, workspace)
    assert_matches_sql(job, history, data.path)
    assert set(job(spark, data.path, workspace).inputFiles()) == set(
        history.inputFiles()
    )
    data.add("downloads", downloads[290:300])
    assert_matches_sql(job, job(spark, data.path, workspace), data.path)


def test_sparse_evaluation_times_select_only_their_lookback_windows(spark, data):
    data.add("metric_samples", [sample("web", 60 * minute) for minute in range(5000)])
    eval_times = [
        (duration_to_micros(at(0) + timedelta(minutes=minute) - EPOCH),)
        for minute in (10, 4900)
    ]
    assert (
        ExplicitEvaluationTimes(spark.createDataFrame(eval_times, ["eval_at"]))
        .visible(read_samples(spark, data.path))
        .count()
        == 10
    )


def test_time_range_is_exact_regardless_of_file_layout(spark, tmp_path):
    for name, times in {"a": [5], "b": [0, 6, 99], "c": [7]}.items():
        pq.write_table(
            pa.table({"ts": [at(seconds) for seconds in times]}),
            tmp_path / f"{name}.parquet",
        )
    samples = spark.read.parquet(str(tmp_path))
    assert (
        get_time_range(samples)
        == get_time_range(samples.union(samples))
        == (at(0), at(99))
    )


def test_probe_joins_one_row_regardless_of_slices_per_key(spark, capsys):
    points = spark.range(4000).selectExpr(
        "1 AS key", "id AS at", "id AS point_id", "4000D - id AS value"
    )
    boundaries = Cuts.sample(points, ["key", "at", "point_id"])
    joined_df = crossing._with_later_slice(
        spark.sql("SELECT 1 AS key, 1D AS level, 0 AS _own"),
        points,
        ["key"],
        boundaries,
    )
    assert collect_sorted_tuples(joined_df, "_later") == [(boundaries.count,)]
    joined_df.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_long_sort_keys_reduce_sample_size(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICE_ROWS", 10)
    monkeypatch.setattr(slicing, "MAX_SAMPLED_BYTES", 50_000)
    df = spark.range(4000).selectExpr(
        "string(id) AS short", "rpad(id, 1000, '.') AS long"
    )
    assert Cuts.sample(df, ["short"]).count > 300
    assert 20 < Cuts.sample(df, ["long"]).count < 100


def test_only_small_tables_are_repartitioned_for_parsing(
    spark, data, monkeypatch, capsys
):
    for split_bytes, is_shuffled in ((2**20, True), (1, False)):
        monkeypatch.setattr(inputs, "_MIN_SPLIT_BYTES", split_bytes)
        inputs.read_for_parsing(spark, data.path, "sensor_files").explain()
        assert ("Exchange" in capsys.readouterr().out) == is_shuffled


def test_table_size_check_supports_hadoop_only_filesystems(spark, data):
    data.add("sensor_files", [{"file_id": 1}])
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./tables", f"file://{data.path}"
    )
    assert (
        inputs.read_for_parsing(
            spark, "viewfs://mounted/tables", "sensor_files"
        ).count()
        == 1
    )


def test_cluster_of_correlated_series_needs_one_exact_check(monkeypatch):
    calls = []
    are_correlated = correlation._are_correlated
    monkeypatch.setattr(
        correlation,
        "_are_correlated",
        lambda *args: calls.append(args) or are_correlated(*args),
    )
    series = [(np.arange(20), np.arange(20.0) * scale) for scale in range(1, 300)]
    all_indices = np.arange(299)
    assert (
        len(
            correlation._build_spanning_forest(
                series, all_indices, all_indices, 0.9, 10
            )
        )
        == 298
    )
    assert len(calls) == 1


def test_huber_regression_converges_in_few_passes_or_raises():
    def count_passes(estimator):
        state, converged = estimator.start(), False
        while not converged:
            state, converged = estimator.advance(
                state, np.array([estimator.summarise(state, rows)])
            )
        return state["passes"]

    rng = np.random.default_rng(0)
    x = rng.normal(10, 8, 5000)
    rows = np.column_stack((x, 19 + 0.2 * x + rng.standard_cauchy(5000), np.ones(5000)))
    assert count_passes(HuberRegression()) <= 8
    with pytest.raises(ArithmeticError, match="not settled"):
        count_passes(HuberRegression(max_passes=2))
