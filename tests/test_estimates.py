"""Check approximate aggregations and sampling against exact results, within their stated error bounds."""

import pytest

from gaugeworks.plans.metrics.inventory import approx_series_cardinality
from gaugeworks.plans.metrics.memory import approx_memory_percentiles
from gaugeworks.plans.sensors.air import approx_air_percentiles
from gaugeworks.plans.sensors.health import (
    sample_daily_readings,
    sensor_stratified_sample,
)
from gaugeworks.plans.sensors.readings import read_readings
from gaugeworks.plans.topics.audits import approx_hot_keys, find_hot_keys
from tests.support import connect_duckdb, collect_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data, awkward):
    return awkward if request.param == "awkward" else str(sample_data / "sf0.1")


def test_air_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact = connect_duckdb(folder).sql("""SELECT ts::DATE, name[5:], list(air)
        FROM (UNPIVOT sensor_readings ON COLUMNS('air_.*') INTO NAME name VALUE air)
        WHERE isfinite(air) AND ts IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    estimates = collect_sorted_tuples(approx_air_percentiles(spark, folder))
    for estimate, (day, room, values) in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:3] == (day, room, len(values))
        for quantile, approx_value in zip((0.5, 0.95, 0.99), estimate[3:]):
            assert sum(value <= approx_value for value in values) >= (
                quantile - 0.005
            ) * len(values)
            assert sum(value < approx_value for value in values) <= (
                quantile + 0.005
            ) * len(values)


def test_memory_percentiles_are_within_one_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT container_name, list(sample_value ORDER BY sample_value) FROM (SELECT DISTINCT * FROM metric_samples)
        WHERE metric = 'container_memory_rss' AND container_name != '' AND isfinite(sample_value) AND sample_value >= 0
        GROUP BY ALL ORDER BY ALL"""
    )
    estimates = collect_sorted_tuples(approx_memory_percentiles(spark, folder))
    for estimate, (name, values) in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == (name, len(values))
        assert estimate[2:] == pytest.approx(
            [values[(p * len(values) - 1) // 100] for p in (50, 95, 99)], rel=0.01
        )


def test_cardinalities_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT metric, date_trunc('hour', ts) AS hour, count(*), count(DISTINCT (container_name, host, cgroup, cpu)),
                  count(DISTINCT nullif(container_name, ''))
        FROM metric_samples GROUP BY metric, ROLLUP (hour) ORDER BY ALL"""
    )
    for estimate, expected in zip(
        collect_sorted_tuples(approx_series_cardinality(spark, folder)),
        exact.fetchall(),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_hot_keys_are_reported_and_rare_keys_are_excluded(spark, folder):
    reported = {
        (topic, key): counts
        for topic, key, *counts in collect_sorted_tuples(approx_hot_keys(spark, folder))
    }
    exact = connect_duckdb(folder).sql(
        """SELECT topic, msg_key, count(*), sum(count(*)) OVER (PARTITION BY topic)
        FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key"""
    )
    for topic, key, count, total in exact.fetchall():
        if (topic, key) in reported:
            assert count >= 0.005 * total
            assert reported.pop((topic, key)) == [
                pytest.approx(count, abs=0.005 * total),
                total,
            ]
        else:
            assert count < 0.01 * total
    assert not reported


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hôt' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END AS msg_key"
    messages = spark.range(500_000).selectExpr("'t' AS topic", key_expr)
    assert collect_sorted_tuples(find_hot_keys(messages)) == [
        ("t", "hôt", pytest.approx(5000, abs=2500), 500_000)
    ]


def test_stratified_sample_selects_up_to_five_readings_per_home_and_day(spark, folder):
    invalid_strata = connect_duckdb(
        folder, picks=sensor_stratified_sample(spark, folder).toArrow()
    ).sql(
        """SELECT home_id, day
        FROM (SELECT *, ts::DATE AS day FROM sensor_readings FULL JOIN picks USING (reading_id, home_id, ts))
        WHERE ts IS NOT NULL GROUP BY home_id, day
        HAVING list(pick_no ORDER BY reading_id) FILTER (pick_no > 0) IS DISTINCT FROM range(1, least(count(*), 5) + 1)
            OR min(stratum_rows) != count(landed_at) OR min(record_date) != day OR count(landed_at) != count(*)"""
    )
    assert invalid_strata.fetchall() == []


def test_sample_is_unbiased_and_deterministic(spark, sample_data):
    readings = read_readings(spark, str(sample_data / "sf0.01"))
    sampled = sample_daily_readings(readings)
    [(first_half_fraction,)] = (
        connect_duckdb(sample_data / "sf0.01", picks=sampled.toArrow())
        .sql("""SELECT avg((place < 0.5)::INT) FROM picks JOIN (
                SELECT reading_id, percent_rank() OVER (PARTITION BY home_id, ts::DATE ORDER BY ts) AS place
                FROM sensor_readings) USING (reading_id) WHERE stratum_rows >= 40""")
        .fetchall()
    )
    assert 0.45 < first_half_fraction < 0.55
    assert (
        collect_sorted_tuples(sampled)
        == collect_sorted_tuples(sample_daily_readings(readings.repartition(5)))
        != collect_sorted_tuples(sample_daily_readings(readings, seed=1))
    )
