"""Paginating an entire table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, sort_array, struct

from gaugeworks.functions import exprs, with_columns
from gaugeworks.operators.ordered import Running, with_running_aggregates
from gaugeworks.session import get_parallelism
from gaugeworks.workspace import materialize


def with_page_slots(
    df: DataFrame, page_size: int, copies_per_task: int = 100_000
) -> DataFrame:
    """Prepend the 1-based columns `page_no` and `slot_no`, the row's position within its page.

    Rows are ordered by all columns, each ascending with nulls last. Duplicate rows are collapsed into
    one row with a count for numbering, then exploded again in chunks of `copies_per_task`.
    """
    if page_size < 1:
        raise ValueError(f"A page must hold at least one row, got {page_size}.")
    row_counts = materialize(df.groupBy(*df.columns).agg(count("*").alias("_copies")))
    offsets = with_running_aggregates(
        row_counts, [], _nulls_last(df), {"_before": Running.total("_copies")}
    )
    offsets = with_columns(
        offsets,
        _first="coalesce(_before, 0)",
        _last="coalesce(_before, 0) + _copies - 1",
    )
    chunks = with_columns(
        offsets, _from=f"explode(sequence(_first, _last, {copies_per_task}))"
    )
    numbered = with_columns(
        chunks.repartition(get_parallelism(df.sparkSession), "_from"),
        _index=f"explode(sequence(_from, least(_from + {copies_per_task - 1}, _last)))",
    )
    return numbered.selectExpr(
        f"_index div {page_size} + 1 AS page_no",
        f"int(_index % {page_size} + 1) AS slot_no",
        *(f"`{column}`" for column in df.columns),
    )


def pages(df: DataFrame, page_size: int) -> DataFrame:
    """Return one row per page, with `page_no` and the ordered array `page_rows`."""
    slots = sort_array(
        collect_list(struct("slot_no", struct(*df.columns).alias("row")))
    )
    return (
        with_page_slots(df, page_size)
        .groupBy("page_no")
        .agg(slots["row"].alias("page_rows"))
    )


def preview(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows, ordered by all columns with nulls last and numbered as `preview_no`.

    Each task keeps at most `limit` rows.
    """
    order = _nulls_last(df)
    sort_fields = ", ".join(f"{expr} AS part_{i}" for i, expr in enumerate(order))
    top_rows = df.orderBy(exprs(*order)).limit(limit)
    collected = top_rows.selectExpr(
        f"sort_array(collect_list(struct({sort_fields}, struct(*) AS row))).row AS rows"
    )
    return collected.selectExpr("posexplode(rows) AS (index, row)").selectExpr(
        "index + 1 AS preview_no", "row.*"
    )


def _nulls_last(df: DataFrame) -> list[str]:
    return [
        expr for column in df.columns for expr in (f"`{column}` IS NULL", f"`{column}`")
    ]
