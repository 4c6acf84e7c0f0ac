"""Temperature statistics that are robust to outliers such as sensor spikes."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import unpivot_expr
from gaugeworks.functions.numbers import finite_or_null, is_finite
from gaugeworks.operators.iterative import State, fit_per_group
from gaugeworks.plans.sensors.readings import valid_temperature_sql, read_readings
from gaugeworks.registry import job
from gaugeworks.schemas import ROOMS

_TOLERANCE = 1e-13
# Ranges from iteratively reweighted least squares (1) to an almost pure Newton step (near 0).
_DAMPING_FACTORS = (1, 0.2, 0.03, 3e-3, 1e-4, 1e-9)
_CANDIDATE_LINE_COLUMNS = [
    (f"level_{i}", f"slope_{i}") for i in range(len(_DAMPING_FACTORS))
]


@dataclass(frozen=True)
class SigmaClipping:
    """Iteratively remove outliers from the mean. Retained values always form one interval. Rows: (value, count)."""

    deviations: float
    max_removals: int

    def start(self) -> State:
        return {
            "low": -np.inf,
            "high": np.inf,
            "removals": -1,
            "total": 0,
            "kept": 0,
            "mean": 0,
            "deviation": 0,
        }

    def summarise(self, state: State, rows: np.ndarray) -> np.ndarray:
        values, counts = rows[
            (rows[:, 0] >= state["low"]) & (rows[:, 0] <= state["high"])
        ].T
        return np.array(_pool_moments(counts, values, 0.0))

    def advance(self, state: State, summaries: np.ndarray) -> tuple[State, bool]:
        inlier_count, mean, variance = _pool_moments(*summaries[summaries[:, 0] > 0].T)
        if inlier_count == state["kept"]:
            return state, True
        # Pad the bounds so that floating-point rounding cannot drop a value exactly on the limit.
        half_width = self.deviations * np.sqrt(variance) * (1 + _TOLERANCE) + abs(
            np.spacing(mean)
        )
        state = {
            "low": max(state["low"], mean - half_width),
            "high": min(state["high"], mean + half_width),
            "removals": state["removals"] + 1,
            "total": state["total"] or inlier_count,
            "kept": inlier_count,
            "mean": mean,
            "deviation": np.sqrt(variance),
        }
        return state, state["removals"] == self.max_removals


def _pool_moments(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray | float
) -> tuple[float, float, float]:
    """Return the combined count, mean and variance of several groups. Exact when all values are equal."""
    if not len(counts):
        return 0.0, 0.0, 0.0
    weights = counts / counts.sum()
    mean = means[0] + weights @ (means - means[0])
    return counts.sum(), mean, weights @ (variances + (means - mean) ** 2)


def compute_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute the temperature mean and standard deviation per home and room after `SigmaClipping`."""
    values = readings.selectExpr(
        "home_id", unpivot_expr("room", ROOMS, value="temperature_{}")
    ).filter(is_finite("value"))
    return fit_per_group(
        values,
        ["home_id", "room"],
        ["value"],
        SigmaClipping(num_stddevs, max_iterations),
    ).selectExpr(
        "home_id",
        "room",
        "bigint(kept) AS kept_values",
        "bigint(total - kept) AS removed_values",
        "int(removals) AS rounds",
        "mean AS mean_temp",
        "deviation AS std_temp",
    )


@job
def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's normal temperature range with up to ten iterations of three-sigma clipping."""
    return compute_clipped_baselines(read_readings(spark, data_dir))


@dataclass(frozen=True)
class HuberRegression:
    """Fit a line by minimising the Huber loss, which is quadratic for residuals up to 1 and linear beyond.

    The first pass computes the ordinary least squares (OLS) fit. Newton's method then converges quickly but may
    overshoot, while iteratively reweighted least squares is stable but slow, so each pass evaluates several blends
    of the two and keeps the best. Raises ArithmeticError if the fit has not converged after `max_passes`.
    Rows: (x, y, count). A line is parameterised by its `level` at x = `centre` and its `slope`. If x is constant,
    the fit is undefined and the loss stays infinite.
    """

    max_passes: int = 1000

    def start(self) -> State:
        state_keys = (
            "passes",
            "pairs",
            "centre",
            "level",
            "slope",
            *(name for line in _CANDIDATE_LINE_COLUMNS for name in line),
        )
        return dict.fromkeys(state_keys, 0) | {"mean_loss": np.inf}

    def summarise(self, state: State, rows: np.ndarray) -> np.ndarray:
        x, y, counts = rows.T
        if not state["passes"]:
            count, mean, variance = _pool_moments(counts, x, 0.0)
            return np.array(
                [count, mean, variance, counts @ y, counts @ ((x - mean) * y)]
            )
        x = x - state["centre"]
        candidate_residuals = (
            y - state[level] - state[slope] * x
            for level, slope in _CANDIDATE_LINE_COLUMNS
        )
        return np.concatenate(
            [
                _compute_huber_sums(x, residuals, counts)
                for residuals in candidate_residuals
            ]
        )

    def advance(self, state: State, summaries: np.ndarray) -> tuple[State, bool]:
        state = state | {"passes": state["passes"] + 1}
        if state["passes"] > self.max_passes:
            raise ArithmeticError(
                f"The line has not settled after {self.max_passes} passes."
            )
        if state["passes"] == 1:
            counts, means, variances, y_sums, cross_products = summaries.T
            num_pairs, x_mean, variance = _pool_moments(counts, means, variances)
            slope = (cross_products.sum() + (means - x_mean) @ y_sums) / (
                num_pairs * variance or np.inf
            )
            # The other candidates stay at zero, a better starting point when an extreme outlier skews the OLS fit.
            ols_params = dict(
                zip(_CANDIDATE_LINE_COLUMNS[-1], (y_sums.sum() / num_pairs, slope))
            )
            return (
                state | ols_params | {"pairs": num_pairs, "centre": x_mean},
                variance == 0,
            )

        candidate_stats = (
            summaries.sum(axis=0).reshape(len(_CANDIDATE_LINE_COLUMNS), -1)
            / state["pairs"]
        )
        best = candidate_stats[best_index := np.argmin(candidate_stats[:, 0])]
        loss = best[0]
        neg_gradient = best[1:3]
        hessian = best[3:7].reshape(2, 2)
        outlier_curvature = best[7:].reshape(2, 2)
        if loss >= state["mean_loss"]:
            return state, True
        params = np.array([state[name] for name in _CANDIDATE_LINE_COLUMNS[best_index]])
        steps = [
            np.linalg.lstsq(
                hessian + damping * outlier_curvature, neg_gradient, rcond=None
            )[0]
            for damping in _DAMPING_FACTORS
        ]
        for names, step in zip(_CANDIDATE_LINE_COLUMNS, steps):
            state |= zip(names, params + step)
        converged = max(neg_gradient @ step for step in steps) <= _TOLERANCE * max(
            loss, _TOLERANCE
        )
        return (
            state | {"level": params[0], "slope": params[1], "mean_loss": loss},
            converged,
        )


def _compute_huber_sums(
    x: np.ndarray, residuals: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the Huber loss, negative gradient, inlier Hessian and reweighted outlier curvature as a flat array."""
    design = np.stack([np.ones_like(x), x])
    clipped = np.clip(residuals, -1, 1)
    is_inlier = clipped == residuals
    outlier_weights = ~is_inlier / np.maximum(np.abs(residuals), 1)
    curvatures = (
        ((design * counts * weights) @ design.T).ravel()
        for weights in (is_inlier, outlier_weights)
    )
    return np.concatenate(
        [
            [counts @ (clipped * (residuals - clipped / 2))],
            design @ (counts * clipped),
            *curvatures,
        ]
    )


def fit_thermal_models(readings: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Fit a per-home `HuberRegression` of living-room on outdoor temperature. A flat slope means good insulation."""
    pairs = readings.selectExpr(
        "home_id",
        f"{valid_temperature_sql('temperature_exterieur')} AS x",
        f"{finite_or_null('temperature_salon')} AS y",
    ).dropna()
    return (
        fit_per_group(pairs, ["home_id"], ["x", "y"], HuberRegression())
        .filter(f"pairs >= {min_pairs} AND {is_finite('mean_loss')}")
        .selectExpr(
            "home_id",
            "bigint(pairs) AS pairs",
            "level - slope * centre AS intercept",
            "slope",
            "mean_loss",
        )
    )


@job
def robust_thermal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each home's insulation with an outlier-robust regression of indoor on outdoor temperature."""
    return fit_thermal_models(read_readings(spark, data_dir))
