"""Top-N rows and percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, with_columns


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark limits each task to `limit` rows per key before the shuffle, so hot keys do not cause skew.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return with_columns(df, **{rank_col: row_number}).filter(f"{rank_col} <= {limit}")


def histogram_percentiles(
    histogram: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    percents: Mapping[str, int],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles per key from a histogram with one weighted row per distinct value.

    `percents` maps output column names to integer percentages; `extra_aggs` lists additional aggregates to return.
    """
    cumulative = with_columns(
        histogram,
        _reached=f"sum({weight_col}) OVER (PARTITION BY {key} ORDER BY {value_col})",
        _all=f"sum({weight_col}) OVER (PARTITION BY {key})",
    )
    percentiles = [
        f"min({value_col}) FILTER (WHERE {weight_col} > 0 AND 100 * _reached >= {percent} * _all) AS {name}"
        for name, percent in percents.items()
    ]
    return cumulative.groupBy(key).agg(*exprs(*extra_aggs, *percentiles))
