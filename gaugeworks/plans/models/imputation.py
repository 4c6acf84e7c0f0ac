"""Imputation of missing office temperatures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.times import timestamp_literal
from gaugeworks.operators.joins import lookup_join
from gaugeworks.plans.models.regression import TRAINING_END, fit_linear
from gaugeworks.plans.sensors.readings import valid_temperature_sql, read_readings
from gaugeworks.registry import job
from gaugeworks.workspace import materialize

# Shrinkage prior: a home's residual correction has weight 0.5 at this many training readings.
_PRIOR_READINGS = 20
# Added to each room's variance (in squared degrees Celsius) because the two rooms are nearly collinear.
_RIDGE_PENALTY = 0.05


def estimate_office(
    readings: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the office temperature from the living room and bedroom for readings at or after `training_end`.

    A global regression is fitted across all homes. Homes with office readings in the training period
    also get a per-home ridge regression on the global model's residuals.
    """
    valid_readings = readings.selectExpr(
        "reading_id",
        "home_id",
        "ts",
        f"{valid_temperature_sql('temperature_salon')} AS salon",
        f"{valid_temperature_sql('temperature_chambre')} AS chambre",
        f"{valid_temperature_sql('temperature_bureau')} AS actual_temp",
    ).dropna(subset=["salon", "chambre"])
    train_df = valid_readings.filter(
        f"ts < {timestamp_literal(training_end)} AND actual_temp IS NOT NULL"
    )
    global_fit = fit_linear(train_df, ["salon", "chambre"], "actual_temp")
    prediction_sql = global_fit.prediction if global_fit else "(salon + chambre) / 2"

    residual_models = materialize(
        _fit_residual_models(
            with_columns(train_df, miss=f"actual_temp - {prediction_sql}")
        )
    )
    correction_sql = "trust * (mean_miss + salon_slope * (salon - mean_salon) + chambre_slope * (chambre - mean_chambre))"
    test_df = valid_readings.filter(f"ts >= {timestamp_literal(training_end)}")
    return lookup_join(
        test_df, residual_models, ["home_id"], "reading_id", "left"
    ).selectExpr(
        "reading_id",
        "home_id",
        "actual_temp",
        f"{prediction_sql} + nvl({correction_sql}, 0) AS estimated_temp",
    )


def _fit_residual_models(train_df: DataFrame) -> DataFrame:
    """Fit a per-home ridge regression of the residual `miss` on the two rooms, in closed form from covariances."""
    moments = train_df.groupBy("home_id").agg(
        *exprs(
            f"count(*) / (count(*) + {_PRIOR_READINGS}) AS trust",
            *(
                f"avg({column}) AS mean_{column}"
                for column in ("miss", "salon", "chambre")
            ),
            *(
                f"var_pop({room}) + {_RIDGE_PENALTY}D AS {room}_spread"
                for room in ("salon", "chambre")
            ),
            *(
                f"covar_pop({room}, miss) AS {room}_pull"
                for room in ("salon", "chambre")
            ),
            "covar_pop(salon, chambre) AS together",
        )
    )
    determinant = "(salon_spread * chambre_spread - together * together)"
    return with_columns(
        moments,
        salon_slope=f"(salon_pull * chambre_spread - chambre_pull * together) / {determinant}",
        chambre_slope=f"(chambre_pull * salon_spread - salon_pull * together) / {determinant}",
    )


@job
def room_temperature_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the office temperature from the other rooms to cover for a failed or missing sensor."""
    return estimate_office(read_readings(spark, data_dir))
