"""Numeric SQL expressions for values that may be null, NaN or infinite."""

from collections.abc import Iterable, Sequence


def is_finite(value: str) -> str:
    """Return true if the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a non-null value to the range `[low, high]`."""
    return f"greatest(least({value}, {high}D), {low}D)"


def relative_change(current: str, previous: str) -> str:
    """Compute `1 - current / previous` as a double, so an increase is negative. Null if `previous` is zero."""
    return f"(1 - try_divide(double({current}), double({previous})))"


def any_abs_exceeds(values: Iterable[str], threshold: float) -> str:
    """Return true if any absolute value is strictly greater than the threshold, even if others are null."""
    return "(" + " OR ".join(f"abs({value}) > {threshold}D" for value in values) + ")"


def strict_greatest(values: Sequence[str]) -> str:
    """Return the greatest value, or null if any is null. The built-in `greatest` skips nulls."""
    any_null = " OR ".join(f"{value} IS NULL" for value in values)
    return f"if({any_null}, NULL, greatest({', '.join(values)}))"


def is_non_constant(value: str) -> str:
    """Build an aggregate that is true unless all values are equal.

    Compares min and max because the variance of a constant is not exactly zero when merged across tasks.
    """
    return f"(min({value}) < max({value}))"


def safe_corr(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate. Null if either input is constant, where the built-in `corr` fails."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({is_non_constant(x)} AND {is_non_constant(y)}, {coefficient}, NULL)"


def floor_div(value: str, divisor: int | str) -> str:
    """Divide by a positive integer, rounding towards negative infinity. `div` truncates towards zero."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def ceil_div(value: str, divisor: int | str) -> str:
    """Divide by a positive integer, rounding towards positive infinity."""
    return floor_div(f"({value}) + {divisor} - 1", divisor)


def plain_decimal(value: str) -> str:
    """Format a finite float or double as its shortest decimal string, without scientific notation."""
    max_fraction_digits = 340
    expanded = (
        f"format_number(double(string({value})), '0.{'#' * max_fraction_digits}')"
    )
    trimmed = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM string({value})))"
    return f"if(contains(string({value}), 'E'), {expanded}, {trimmed})"
