"""Remove boilerplate lines that repeat across many pages of a site. Implemented entirely in Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeworks.functions import (
    bind_once,
    exprs,
    with_columns,
    with_column_evaluated_once,
)
from gaugeworks.llm.corpus import (
    own,
    stash_input_columns,
    stage_to_storage,
    restore_input_columns,
)
from gaugeworks.operators.joins import lookup_join

_LINES = rf"split(string({own('text')}), '\n')"
# Comparison key for a line: the hash of its trimmed text, or null if it is blank.
_LINE_KEY = bind_once(
    "bare", r"btrim(line, ' \t\r')", "if(bare = '', NULL, xxhash64(bare))"
)


def drop_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    may_empty: bool = True,
) -> DataFrame:
    """Remove lines from `text` that occur on more than `max_ratio` of a host's pages and on at least `min_pages`.

    `host` is a SQL expression, such as `try_parse_url(url, 'HOST')`; null hosts are grouped as one site. Every row
    counts as a page, including duplicates and null texts, and ids are ignored. Lines are split on LF and trimmed for
    comparison. Blank lines are kept. Adds `n_lines` and `n_dropped`. No rows are dropped: an all-boilerplate page gets
    an empty string, and null text stays null with zero lines. Other columns pass through unless they share a name
    with an added column, and empty input produces empty output.

    Every line of a heavily duplicated page is frequent, so all its copies are emptied. With `may_empty=False`, a page
    that would retain only blank lines is left unchanged, so downstream deduplication can choose among the copies.

    Only hashes are shuffled, unless the per-host key lists are too large to broadcast, which also shuffles the text.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    pages_df = stash_input_columns(docs, host=f"xxhash64(string({host}))")
    host_keys_df = stage_to_storage(
        _find_boilerplate_keys(pages_df, max_ratio, min_pages)
    )
    joined_df = lookup_join(
        pages_df, host_keys_df, ["host"], "to_json(struct(*))", "left"
    )
    lines_df = with_column_evaluated_once(joined_df, "lines", _LINES)
    cleaned_df = with_column_evaluated_once(
        lines_df, "kept", f"filter(lines, line -> NOT {_is_boilerplate_key(_LINE_KEY)})"
    )
    if not may_empty:
        cleaned_df = with_columns(
            cleaned_df,
            kept=f"if(exists(kept, line -> {_LINE_KEY} IS NOT NULL), kept, lines)",
        )
    return restore_input_columns(
        cleaned_df,
        text=r"array_join(kept, '\n')",
        n_lines="bigint(nvl(array_size(lines), 0))",
        n_dropped="bigint(nvl(array_size(lines) - array_size(kept), 0))",
    )


def _find_boilerplate_keys(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each host's sorted boilerplate `keys`. Their count is at most its mean lines per page / `max_ratio`."""
    # Every page also emits a null key, so the same scan yields the page count per host.
    keys_expr = f"array_union(array(bigint(NULL)), nvl(transform({_LINES}, line -> {_LINE_KEY}), array()))"
    counts_df = (
        pages_df.selectExpr("host", f"explode({keys_expr}) AS key")
        .groupBy("host", "key")
        .count()
    )
    counts_df = stage_to_storage(counts_df.filter(col("count") >= min_pages))
    totals_df = counts_df.filter("key IS NULL").selectExpr("host", "count AS total")
    line_counts_df = lookup_join(
        counts_df.filter("key IS NOT NULL"), totals_df, ["host"], "key"
    )
    frequent_df = line_counts_df.filter(col("count") / col("total") > max_ratio)
    host_keys_df = frequent_df.groupBy("host").agg(
        *exprs("sort_array(collect_list(key)) AS keys")
    )
    return with_columns(
        host_keys_df,
        steps="transform(sequence(length(bin(size(keys))) - 1, 0), bit -> shiftleft(1, bit))",
    )


def _is_boilerplate_key(key: str) -> str:
    """Test whether `key` is in `keys` using binary search, which avoids O(lines * keys) work per page."""
    index_expr = "aggregate(steps, 0, (place, step) -> if(get(keys, place + step) <= key, place + step, place))"
    return bind_once("key", key, f"nvl(get(keys, {index_expr}) = key, false)")
