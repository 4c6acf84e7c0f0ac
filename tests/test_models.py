"""Validate models against NumPy reference implementations and by their accuracy on held-out days."""

import math
from datetime import datetime

import numpy as np
import pytest

from gaugeworks.functions import with_columns
from gaugeworks.operators.iterative import fit_per_group
from gaugeworks.plans.metrics.samples import CPU_METRIC, MEMORY_METRIC
from gaugeworks.plans.models.anomalies import container_anomaly_scores
from gaugeworks.plans.models.forecasts import (
    air_risks,
    forecast_temperature,
    poor_air_warning,
    temperature_forecast,
)
from gaugeworks.plans.models.imputation import estimate_office, room_temperature_impute
from gaugeworks.plans.models.patterns import (
    day_profile_clusters,
    compute_principal_components,
    sensor_principal_components,
)
from gaugeworks.plans.models.robust import (
    HuberRegression,
    SigmaClipping,
    clipped_temperature_baseline,
    robust_thermal_fit,
)
from gaugeworks.plans.sensors.readings import read_readings
from gaugeworks.schemas import MEASURES, ROOMS
from gaugeworks.sources.versioned import read_stored_table
from tests.support import assert_same_rows, at, connect_duckdb, collect_sorted_tuples

HOURLY_SALON_SQL = """
    SELECT home_id, date_trunc('hour', ts) AS hour, avg(temperature_salon) AS mean
    FROM sensor_readings WHERE temperature_salon BETWEEN -30 AND 60 AND ts IS NOT NULL GROUP BY ALL"""


@pytest.fixture
def small(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def large(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["small", "awkward"])
def either(request):
    return request.getfixturevalue(request.param)


def roc_auc(labels, scores):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def huber_loss(x, y, intercept, slope):
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
    ).mean()


def test_forecast_outperforms_persistence_baseline(spark, small, workspace):
    forecast_df = temperature_forecast(spark, small, workspace)
    expected = connect_duckdb(small).sql(
        f"""WITH hours AS ({HOURLY_SALON_SQL}) SELECT a.home_id, a.hour, b.mean, a.mean FROM hours a
        JOIN hours b ON a.home_id = b.home_id AND a.hour = b.hour + INTERVAL 3 HOUR WHERE a.hour >= '2025-03-26'"""
    )
    assert_same_rows(
        collect_sorted_tuples(forecast_df.drop("predicted_temp")), expected.fetchall()
    )
    pdf = forecast_df.toPandas()
    metrics = read_stored_table(workspace, "forecast_errors").first()
    assert metrics.model_error == pytest.approx(
        (pdf.predicted_temp - pdf.actual_temp).abs().mean()
    )
    assert metrics.model_error < 0.5 * metrics.baseline_error


def test_air_warning_auc_exceeds_current_air_baseline(spark, large):
    warnings_df = poor_air_warning(spark, large)
    expected = connect_duckdb(large).sql(
        """WITH hours AS (SELECT home_id, date_trunc('hour', ts) AS hour, avg(air_chambre) AS air
                          FROM sensor_readings WHERE isfinite(air_chambre) GROUP BY ALL)
        SELECT a.*, b.air > 1000
        FROM hours a JOIN hours b ON a.home_id = b.home_id AND b.hour = a.hour + INTERVAL 1 HOUR
        WHERE a.hour >= '2025-03-26' AND a.air <= 1000"""
    )
    assert_same_rows(
        collect_sorted_tuples(warnings_df.drop("risk")), expected.fetchall()
    )
    pdf = warnings_df.toPandas()
    assert pdf.risk.between(0, 1).all()
    baseline_auc = roc_auc(pdf.turned_poor, pdf.current_air)
    assert roc_auc(pdf.turned_poor, pdf.risk) > max(0.9, baseline_auc)


def test_office_imputation_outperforms_home_mean_baseline(spark, large):
    connection = connect_duckdb(
        large, estimates=room_temperature_impute(spark, large).toArrow()
    )
    [(row_count, finite_count, model_mae, baseline_mae, expected_count)] = (
        connection.sql(
            """WITH training AS (FROM sensor_readings WHERE ts < '2025-03-26' AND temperature_bureau BETWEEN -30 AND 60)
        SELECT count(*), count_if(isfinite(estimated_temp)), avg(abs(estimated_temp - actual_temp)),
               avg(abs(coalesce(mean, (SELECT avg(temperature_bureau) FROM training)) - actual_temp)),
               (SELECT count(*) FROM sensor_readings WHERE ts >= '2025-03-26'
                AND temperature_salon BETWEEN -30 AND 60 AND temperature_chambre BETWEEN -30 AND 60)
        FROM estimates
        LEFT JOIN (SELECT home_id, avg(temperature_bureau) AS mean FROM training GROUP BY ALL) USING (home_id)"""
        ).fetchall()
    )
    assert row_count == finite_count == expected_count
    assert model_mae < 0.5 * baseline_mae


@pytest.mark.parametrize(
    ("model", "measure", "changed_from", "unaffected", "columns"),
    [
        (
            forecast_temperature,
            "temperature_salon",
            "03-29",
            "hour_start < '2025-03-29 03:00'",
            "hour_start predicted_temp",
        ),
        (
            air_risks,
            "air_chambre",
            "03-29",
            "hour_start < '2025-03-29'",
            "hour_start risk",
        ),
        (
            estimate_office,
            "temperature_bureau",
            "03-26",
            "true",
            "reading_id estimated_temp",
        ),
    ],
)
def test_predictions_have_no_data_leakage(
    spark, small, model, measure, changed_from, unaffected, columns
):
    readings_df = read_readings(spark, small)
    perturbed_df = with_columns(
        readings_df,
        **{
            measure: f"if(ts >= '2025-{changed_from}', float({measure} / 2), {measure})"
        },
    )
    before, after = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_tuples(
                model(df).where(unaffected), "home_id", *columns.split()
            )
        }
        for df in (readings_df, perturbed_df)
    )
    assert before and before == pytest.approx(
        {key: after[key] for key in before}, rel=1e-6
    )


@pytest.mark.parametrize(
    "first_day", [25, 27], ids=["constant training data", "no training data"]
)
def test_models_handle_constant_or_empty_training_data(spark, data, first_day):
    timestamps = [
        datetime(2025, 3, day, hour) for day in (first_day, 28) for hour in range(24)
    ]
    base_reading = {"home_id": 1, "landed_at": at(0)} | dict.fromkeys(MEASURES, 20)
    data.add(
        "sensor_readings",
        [base_reading | {"reading_id": i, "ts": ts} for i, ts in enumerate(timestamps)],
    )
    assert set(
        collect_sorted_tuples(temperature_forecast(spark, data.path), "predicted_temp")
    ) == {(20,)}
    assert set(
        collect_sorted_tuples(
            room_temperature_impute(spark, data.path), "estimated_temp"
        )
    ) == {(20,)}
    assert max(collect_sorted_tuples(poor_air_warning(spark, data.path), "risk")) < (
        0.01,
    )
    assert (
        collect_sorted_tuples(
            day_profile_clusters(spark, data.path), "day_mean", "squared_distance"
        )
        == [(20, 0)] * 2
    )


def test_clusters_explain_most_of_the_variance(spark, large, workspace):
    result = day_profile_clusters(spark, large, workspace).toArrow()
    daily_pdf = (
        connect_duckdb(large, result=result)
        .sql(
            f"""FROM result FULL JOIN (
            SELECT home_id, hour::DATE AS record_date, list(mean ORDER BY hour) AS means
            FROM ({HOURLY_SALON_SQL}) GROUP BY ALL HAVING count(*) = 24) USING (home_id, record_date)"""
        )
        .df()
    )
    hourly_means = np.stack(daily_pdf.means)
    profiles = hourly_means - hourly_means.mean(axis=1, keepdims=True)
    assert np.allclose(daily_pdf.day_mean, hourly_means.mean(axis=1))
    for cluster_no, count, centroid in read_stored_table(
        workspace, "mean_day_profiles"
    ).collect():
        in_cluster = daily_pdf.cluster_no == cluster_no
        assert count == in_cluster.sum() and np.allclose(
            centroid, profiles[in_cluster].mean(axis=0)
        )
        assert np.allclose(
            daily_pdf.squared_distance[in_cluster],
            ((profiles[in_cluster] - centroid) ** 2).sum(axis=1),
        )
    assert set(daily_pdf.cluster_no) == {0, 1, 2, 3}
    assert (
        daily_pdf.squared_distance.sum()
        < 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_principal_components_are_eigenvectors_of_correlation_matrix(spark, small):
    values = (
        connect_duckdb(small)
        .sql(f"SELECT {', '.join(MEASURES)} FROM sensor_readings")
        .df()
        .to_numpy(float)
    )
    values = values[np.isfinite(values).all(axis=1)]
    corr_matrix = np.corrcoef(values.T)
    components_pdf = sensor_principal_components(spark, small).toPandas()
    assert set(components_pdf.readings) == {len(values)}
    top_eigenvalues = np.linalg.eigvalsh(corr_matrix)[:-4:-1]
    for variance, (_, component) in zip(
        top_eigenvalues, components_pdf.groupby("component_no"), strict=True
    ):
        vector = component.set_index("measure_name").loading[list(MEASURES)].to_numpy()
        assert np.allclose(corr_matrix @ vector, variance * vector)
        assert np.allclose(component.variance_share, variance / 12)
        assert (
            np.linalg.norm(vector) == pytest.approx(1)
            and vector.max() == np.abs(vector).max()
        )


def test_pca_returns_no_components_when_a_measure_is_constant(spark, small):
    assert compute_principal_components(
        with_columns(read_readings(spark, small), air_salon="float(400.1)")
    ).isEmpty()


def test_sigma_clipping_matches_numpy_reference(spark, either):
    expected = []
    for home_id, readings in (
        connect_duckdb(either).sql("FROM sensor_readings").df().groupby("home_id")
    ):
        for room in ROOMS:
            values = readings[f"temperature_{room}"].to_numpy(float)
            inliers = values = values[np.isfinite(values)]
            iterations = 0
            while (
                len(inliers)
                and iterations < 10
                and (
                    is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
                ).any()
            ):
                inliers = inliers[~is_outlier]
                iterations = iterations + 1
            if len(inliers):
                expected.append(
                    (
                        home_id,
                        room,
                        len(inliers),
                        len(values) - len(inliers),
                        iterations,
                        inliers.mean(),
                        inliers.std(),
                    )
                )
    assert_same_rows(
        collect_sorted_tuples(clipped_temperature_baseline(spark, either)), expected
    )


def test_robust_fit_minimizes_huber_loss(spark, either):
    pairs_pdf = (
        connect_duckdb(either)
        .sql(
            """SELECT home_id, temperature_exterieur::DOUBLE AS x, temperature_salon::DOUBLE AS y FROM sensor_readings
        WHERE x BETWEEN -30 AND 60 AND isfinite(y) QUALIFY count(*) OVER (PARTITION BY home_id) >= 30"""
        )
        .df()
    )
    fits = collect_sorted_tuples(robust_thermal_fit(spark, either))
    home_groups = pairs_pdf.groupby("home_id")
    for (home_id, count, intercept, slope, loss), (expected_id, home_pdf) in zip(
        fits, home_groups, strict=True
    ):
        assert (home_id, count) == (expected_id, len(home_pdf))
        assert loss == pytest.approx(
            huber_loss(home_pdf.x, home_pdf.y, intercept, slope)
        )
        for delta in (
            np.random.default_rng(0).normal(size=(30, 2))
            * np.logspace(-6, 0, 30)[:, None]
        ):
            assert huber_loss(
                home_pdf.x, home_pdf.y, intercept + delta[0], slope + delta[1]
            ) >= loss * (1 - 1e-10)


@pytest.mark.parametrize(
    ("fit", "inputs", "results"),
    [
        (SigmaClipping(3, 3), ["y"], ["kept", "removals", "mean", "deviation"]),
        (HuberRegression(), ["x", "y"], ["mean_loss"]),
    ],
)
def test_sharded_fit_matches_unsharded_fit(spark, fit, inputs, results):
    rng = np.random.default_rng(4)
    rows = [
        (min(i % 20, 2), x, 0.2 * x + rng.standard_cauchy())
        for i, x in enumerate(rng.normal(size=600).tolist())
    ]
    df = spark.createDataFrame(rows, ["key", "x", "y"])
    unsharded_df, sharded_df = (
        fit_per_group(df, ["key"], inputs, fit, max_task_rows)
        for max_task_rows in (600, 100)
    )
    assert_same_rows(
        collect_sorted_tuples(sharded_df, "key", *results),
        collect_sorted_tuples(unsharded_df, "key", *results),
    )


def test_anomaly_scores_flag_multivariate_outlier(spark, data):
    samples, cpu_counter = [], 0
    for minute in range(120):
        load = 2 + math.sin(minute / 3)
        cpu_counter += 10 * load
        # Minute 80 combines high CPU usage with low memory usage; neither is an outlier on its own.
        memory = 1e8 * (1.1 if minute == 80 else load)
        labels = {
            "container_name": "web",
            "host": "a",
            "cgroup": "/1",
            "ts": at(60 * minute),
        }
        samples += [labels | {"metric": CPU_METRIC, "sample_value": cpu_counter}] * 2
        samples += [labels | {"metric": MEMORY_METRIC, "sample_value": memory}]
    data.add("metric_samples", samples)
    assert collect_sorted_tuples(
        container_anomaly_scores(spark, data.path).where("is_unusual"), "minute_start"
    ) == [(at(60 * 80),)]


def test_every_container_minute_has_finite_anomaly_score(spark, either):
    scores_df = container_anomaly_scores(spark, either).where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    expected = connect_duckdb(either).sql(
        f"""SELECT DISTINCT container_name, host, cgroup, date_trunc('minute', ts) FROM metric_samples
        WHERE container_name != '' AND isfinite(sample_value) AND metric IN ('{CPU_METRIC}', '{MEMORY_METRIC}')"""
    )
    assert_same_rows(
        collect_sorted_tuples(
            scores_df, "container_name", "host", "cgroup", "minute_start"
        ),
        expected.fetchall(),
    )
