"""Short-term forecasts based on each home's daily seasonality."""

import logging
import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import with_columns
from gaugeworks.functions.numbers import clamp, finite_or_null
from gaugeworks.functions.times import timestamp_literal
from gaugeworks.plans.models.regression import TRAINING_END, LinearFit, fit_linear
from gaugeworks.plans.sensors.readings import (
    compute_hourly_means,
    lag_hours_sql,
    valid_temperature_sql,
    read_readings,
)
from gaugeworks.registry import job
from gaugeworks.sources.versioned import store_table
from gaugeworks.workspace import Workspace, materialize

log = logging.getLogger(__name__)

SEASONAL_LOOKBACK_DAYS = 14

_SEASONAL_FEATURES = ("trust * usual_change", "trust * usual_distance")
_TIME_OF_DAY_FEATURES = tuple(
    f"{trig_fn}(radians({15 * harmonic} * pmod(hour_no, 24)))"
    for harmonic in (1, 2)
    for trig_fn in ("sin", "cos")
)
_PERSISTENCE_FIT = LinearFit("0D", 0.0)


def _with_seasonal_features(
    hourly: DataFrame, observed_col: str, target_col: str
) -> DataFrame:
    """Add features from the same hour on the home's previous days, and a `trust` weight that grows with that history.

    `usual_change` is the mean change from `observed_col` to `target_col`, and `usual_distance` is the mean target
    minus the current observed value. Both use a trailing window of previous days, so a new home warms up quickly.
    """
    trailing_window = f"""OVER (
        PARTITION BY home_id, pmod(hour_no, 24) ORDER BY hour_no ROWS BETWEEN {SEASONAL_LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING)"""
    return with_columns(
        hourly,
        usual_change=f"nvl(avg({target_col} - {observed_col}) {trailing_window}, 0)",
        usual_distance=f"nvl(avg({target_col}) {trailing_window} - {observed_col}, 0)",
        trust=f"1 - 1 / (count(*) {trailing_window} + 1)",
    )


def forecast_temperature(
    readings: DataFrame, hours_ahead: int = 3, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the hourly mean living-room temperature, its `hours_ahead` lag and a forecast, from `training_end` on.

    A single regression across all homes predicts the change from each home's seasonal features, falling back
    on time-of-day features while a home has little history.
    """
    if not 1 <= hours_ahead <= 24:
        raise ValueError(f"Can forecast 1 to 24 hours ahead, not {hours_ahead}.")
    hourly = compute_hourly_means(
        readings, {"actual_temp": valid_temperature_sql("temperature_salon")}
    )
    pairs = with_columns(
        hourly, earlier_temp=lag_hours_sql("actual_temp", hours_ahead)
    ).dropna()
    dataset = materialize(_with_seasonal_features(pairs, "earlier_temp", "actual_temp"))

    training_filter = (
        f"hour_start <= {timestamp_literal(training_end - timedelta(hours=1))}"
    )
    features = [
        *_SEASONAL_FEATURES,
        *(f"(1 - trust) * {feature}" for feature in _TIME_OF_DAY_FEATURES),
    ]
    delta_model = (
        fit_linear(
            dataset.filter(training_filter), features, "actual_temp - earlier_temp"
        )
        or _PERSISTENCE_FIT
    )
    return dataset.filter(
        f"hour_start >= {timestamp_literal(training_end)}"
    ).selectExpr(
        "home_id",
        "hour_start",
        "earlier_temp",
        "actual_temp",
        f"earlier_temp + {delta_model.prediction} AS predicted_temp",
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the persistence (no-change) baseline."""
    return forecast.selectExpr(
        "count(*) AS forecasts",
        "avg(abs(predicted_temp - actual_temp)) AS model_error",
        "avg(abs(earlier_temp - actual_temp)) AS baseline_error",
    )


@job
def temperature_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train a model to forecast living-room temperature three hours ahead, and evaluate it on later days.

    The model and baseline errors are logged and stored as `forecast_errors`.
    """
    forecast = forecast_temperature(read_readings(spark, data_dir))
    errors = store_table(
        forecast_errors(forecast),
        workspace or Workspace.scratch(spark),
        "forecast_errors",
    )
    log.info(
        "%d forecasts: mean absolute error %s, against %s for the baseline",
        *errors.first(),
    )
    return forecast


def air_risks(
    readings: DataFrame, limit: float = 1000, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Estimate the `risk` that bedroom air currently within `limit` exceeds it next hour, from `training_end` on.

    A regression forecasts the next hour. The risk is the probability that the actual value exceeds the
    limit, assuming logistically distributed residuals scaled to the training error.
    """
    hourly = compute_hourly_means(
        readings, {"current_air": finite_or_null("air_chambre")}
    )
    pairs = with_columns(hourly, next_air=lag_hours_sql("current_air", -1)).dropna()
    # Clamp sensor spikes so that they do not distort the seasonal features.
    clamped = with_columns(
        pairs,
        tame_current=clamp("current_air", 0, 2 * limit),
        tame_next=clamp("next_air", 0, 2 * limit),
    )
    dataset = materialize(
        _with_seasonal_features(clamped, "tame_current", "tame_next").filter(
            f"current_air <= {limit}"
        )
    )

    training_filter = (
        f"hour_start <= {timestamp_literal(training_end - timedelta(hours=2))}"
    )
    features = ["tame_current", *_SEASONAL_FEATURES, *_TIME_OF_DAY_FEATURES]
    delta_model = (
        fit_linear(
            dataset.filter(training_filter), features, "tame_next - tame_current"
        )
        or _PERSISTENCE_FIT
    )
    scale = max(delta_model.training_error, 1.0) * math.sqrt(3) / math.pi
    return dataset.filter(
        f"hour_start >= {timestamp_literal(training_end)}"
    ).selectExpr(
        "home_id",
        "hour_start",
        "current_air",
        f"next_air > {limit} AS turned_poor",
        f"1 / (1 + exp(({limit} - tame_current - {delta_model.prediction}) / {scale}D)) AS risk",
    )


@job
def poor_air_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict poor bedroom air quality one hour ahead, and evaluate it on later days."""
    return air_risks(read_readings(spark, data_dir))
