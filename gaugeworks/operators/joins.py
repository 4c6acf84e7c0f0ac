"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from gaugeworks.functions import with_columns
from gaugeworks.session import get_parallelism

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_ROWS = 1_000_000

_SAMPLED_PER_HOT_KEY = 100


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small. Use for joins without hot keys."""
    return broadcast(lookup) if _is_small(lookup) else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized lookup table if its measured size is small, otherwise use `salted_join`."""
    if _is_small(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_expr, how)


def skew_checked_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Use `salted_join` if sampling finds a key with about `HOT_KEY_ROWS` rows or more, otherwise a regular join.

    Intended for inputs that are cheap to scan and have mostly rare keys, where salting would double the shuffle.
    """
    if not has_hot_key(rows, keys, HOT_KEY_ROWS):
        return rows.join(lookup, list(keys), how)
    return salted_join(rows, lookup, keys, salt_expr, how)


def has_hot_key(rows: DataFrame, keys: Sequence[str], row_threshold: int) -> bool:
    """Estimate from a sample whether any key has at least `row_threshold` rows."""
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / row_threshold)
    sample_counts = (
        rows.sample(fraction, seed=0).groupBy(*keys).agg(count("*").alias("_rows"))
    )
    return not sample_counts.filter(col("_rows") >= fraction * row_threshold).isEmpty()


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join (`inner` or `left`) a lookup table of any size, salting each join key to spread its rows across tasks.

    `salt_expr` is a SQL expression that varies within a key. Each lookup row is replicated only for the
    salts that occur with its key, so rare keys add no overhead.
    """
    num_salts = get_parallelism(rows.sparkSession)
    salted = with_columns(rows, _salt=f"pmod(xxhash64({salt_expr}), {num_salts})")
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _is_small(table: DataFrame) -> bool:
    return (
        table.selectExpr("nvl(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )
