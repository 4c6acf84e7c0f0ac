"""Check physical plans for regressions that would limit scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gaugeworks.plans.sensors import history
from gaugeworks.registry import get_all_jobs
from tests.support import at

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain_job(job_name):
        JOBS[job_name](spark, str(sample_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Capture the physical plan of every Parquet write during the test, including intermediate results."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        # A partitioned write sorts by the partition columns unless the rows are already sorted.
        df = (
            writer._df.sortWithinPartitions(options["partitionBy"])
            if "partitionBy" in options
            else writer._df
        )
        df.explain()
        plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def count_operator(operator, plans):
    return [len(re.findall(rf"\b{operator} ", plan)) for plan in plans]


def make_readings():
    return [
        {
            "reading_id": i,
            "home_id": 1,
            "ts": at(600 * i),
            "landed_at": at(0),
            "air_salon": i,
        }
        for i in range(5)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "worst_air_quality",
        "lag_self_default",
        "humidity_changes_by_time",
        "sensor_resample_fill",
        "sensor_smooth",
        "stuck_sensor_runs",
        "customer_table_paged",
        "cpu_usage_range",
        "memory_alerts",
        "csv_topic_reconcile",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, name):
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InArrow", plan_of(name)
    )


def test_daily_report_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall("ReadSchema: (.*)", plan_of("daily_avg_temperature"))
    assert (
        "temperature_salon" in read_schema
        and "humidity" not in read_schema
        and "landed_at" not in read_schema
    )


def test_humidity_changes_uses_one_shuffle(plan_of):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of("humidity_changes"))) == 1


@pytest.mark.parametrize("name", ["cpu_usage_instant", "memory_usage_instant"])
def test_metric_and_time_filters_are_pushed_down(plan_of, name):
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan_of(name))
    assert "EqualTo(metric," in pushed_filters and "GreaterThan(ts," in pushed_filters


def test_gap_fill_smoothing_and_write_share_one_shuffle_and_sort(
    spark, data, stored_plans
):
    data.add("sensor_readings", make_readings())
    JOBS["sensor_history_to_csv"](spark, data.path)
    # The first plan corrects the readings. The second shuffles once for interpolation and once by home.
    assert count_operator("Exchange", stored_plans) == [1, 2]
    assert (
        "MapInArrow" in stored_plans[-1]
        and count_operator("Sort", stored_plans)[-1] == 2
    )


def test_staleness_collect_set_excludes_labels_and_values(spark, data, stored_plans):
    data.add(
        "metric_samples",
        [{"metric": "up", "host": "a", "cgroup": "b", "ts": at(0), "sample_value": 1}],
    )
    JOBS["metric_staleness_markers"](spark, data.path)
    aggregate_nodes = re.findall(
        "ObjectHashAggregate.*collect_set.*", "".join(stored_plans)
    )
    assert aggregate_nodes and not re.findall(
        "container_name|metric|host#|cgroup|cpu|value", "".join(aggregate_nodes)
    )


def test_initial_load_and_merge_each_use_one_shuffle_and_sort(
    spark, data, stored_plans
):
    metadata = {
        "topic": "sensores",
        "partition_id": 0,
        "msg_offset": 0,
        "appended_at": at(0),
    }
    data.add("sensor_readings", make_readings())
    data.add(
        "topic_messages",
        [metadata | {"home_id": 1, "msg_value": f'{{"timestamp": "{at(0)}"}}'}],
    )
    JOBS["sensor_readings_upsert"](spark, data.path)
    load_plan, _, merge_plan = stored_plans
    assert (
        count_operator("Exchange", [load_plan, merge_plan])
        == count_operator("Sort", [load_plan, merge_plan])
        == [1, 1]
    )


def test_hot_timestamp_readings_are_deduplicated_before_shuffle(
    spark, data, stored_plans, monkeypatch
):
    monkeypatch.setattr(history, "HOT_TIME_READINGS", 5)
    data.add(
        "sensor_readings", [reading | {"ts": at(0)} for reading in make_readings()]
    )
    assert [
        row.air_salon
        for row in JOBS["sensor_readings_upsert"](spark, data.path).collect()
    ] == [4]
    assert "partial_max_by" in stored_plans[0].rpartition("Exchange")[2]
