"""Score texts using prediction by partial matching (PPM; Cleary and Witten, 1984) with Moffat's escape method C.

Each byte is predicted from the longest context (the preceding bytes) seen in training. If the byte never followed that
context, the model codes an *escape* and backs off to the next shorter context, *excluding* the symbols that the longer
one would have predicted. The final fallback is a uniform distribution over unseen bytes.

The context trie is stored as two DataFrames, so it need not fit on one machine. An n-gram is packed into a big-endian
integer: shifting right by one byte gives a symbol's context, and masking gives the next shorter context.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from gaugeworks.functions import exprs, with_columns
from gaugeworks.llm.corpus import stage_to_storage
from gaugeworks.llm.keyed_sums import KeyExtractor, count_keys, sum_key_scores
from gaugeworks.llm.tasks import sizes_to_offsets
from gaugeworks.operators.joins import salted_join, skew_checked_join

# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text symbol.
_BOUNDARY_MARKER = b"\xff"
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class ContextTrie:
    """A trained PPM model.

    `edges` holds the `count` of each `key`, a context of `depth` bytes followed by a symbol. For each `depth` and
    `context`, `nodes` holds the `total` of those counts, the number of distinct `symbols`, and the total count of the
    same symbols in the next shorter context (`excluded`).
    """

    order: int
    keys_of: KeyExtractor
    nodes: DataFrame
    edges: DataFrame


def train_ppm(docs: DataFrame, order: int = 5, normalise: bool = True) -> ContextTrie:
    """Train a PPM model by counting every byte in its contexts of up to `order` bytes, without pruning.

    If `normalise` is set, texts are lowercased (ASCII only) and whitespace is trimmed and collapsed to single spaces.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    extract_keys = partial(_extract_ngrams, order=order, normalise=normalise)
    by_depth = _explode_depths(
        count_keys(docs, extract_keys).withColumnRenamed("key", "gram"), order
    )
    edges = stage_to_storage(
        by_depth.groupBy("depth", "key").agg(*exprs("sum(count) AS count"))
    )
    # No node has more than 256 edges or children, so neither this join nor the aggregation has a hot key.
    suffixes = edges.filter(f"depth < {order}").selectExpr(
        "depth + 1 AS depth", "key AS tail", "count AS shorter_count"
    )
    joined = with_columns(edges, tail=_last_bytes("key", "depth")).join(
        suffixes, ["depth", "tail"], "left"
    )
    nodes = joined.groupBy(*exprs("depth", "shiftright(key, 8) AS context")).agg(
        *exprs(
            "sum(count) AS total",
            "count(*) AS symbols",
            "sum(shorter_count) AS excluded",
        )
    )
    return ContextTrie(order, extract_keys, stage_to_storage(nodes), edges)


def ppm_scores(docs: DataFrame, trie: ContextTrie) -> DataFrame:
    """Return `doc_id`, the row key `doc`, the full text's log10 probability `score` and `bits_per_byte` for each row.

    The end-of-text symbol is coded and counted as a byte, so null and empty texts have finite scores. An untrained
    model uses eight bits per symbol. Duplicate rows and rows with null ids are scored independently. Other columns
    are dropped, and empty input returns no rows.
    """
    max_order_edges = with_columns(
        trie.edges.filter(f"depth = {trie.order}"), context="shiftright(key, 8)"
    )
    log_prob_expr = f"log10(count / (total + {_escape_count('symbols')})) AS price"
    log_probs = stage_to_storage(
        max_order_edges.join(trie.nodes, ["depth", "context"]).selectExpr(
            "key", "count", log_prob_expr
        )
    )
    sums = stage_to_storage(sum_key_scores(docs, trie.keys_of, log_probs))

    unseen = sums.selectExpr("row", "explode(unlisted) AS gram")
    backoff_scores = skew_checked_join(
        unseen,
        _compute_backoff_log_probs(
            stage_to_storage(unseen.select("gram").distinct()), trie
        ),
        ["gram"],
        "row",
    )
    scored = sums.drop("unlisted").join(
        backoff_scores.groupBy("row").agg(*exprs("sum(price) AS rest")), "row", "left"
    )
    scored = with_columns(scored, score="total + nvl(rest, 0)")
    return scored.selectExpr(
        "doc.doc_id",
        "doc",
        "score",
        f"-score / {math.log10(2)}D / n_keys AS bits_per_byte",
    )


def _extract_ngrams(
    texts: list[bytes], order: int, normalise: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each symbol with its `order` preceding bytes, and return these n-grams with per-text offsets."""
    if normalise:
        texts = [b" ".join(text.lower().split()) for text in texts]
    # Each text is followed by its end-of-text symbol and the padding for the next text's initial context.
    data = _BOUNDARY_MARKER * 7 + (_BOUNDARY_MARKER * (order + 1)).join([*texts, b""])
    ngrams = np.ndarray(len(data) - 7, ">i8", data, strides=(1,)) & (
        2 ** (8 * order + 8) - 1
    )
    ends = sizes_to_offsets(len(text) + order + 1 for text in texts)[1:]
    padding_indices = (ends[:, None] - np.arange(1, order + 1)).ravel()
    return np.delete(ngrams, padding_indices), sizes_to_offsets(
        len(text) + 1 for text in texts
    )


def _compute_backoff_log_probs(ngrams: DataFrame, trie: ContextTrie) -> DataFrame:
    """Compute the log10 probability `price` of each `gram`, backing off until a context predicts its symbol."""
    steps = with_columns(
        _explode_depths(ngrams, trie.order), context="shiftright(key, 8)"
    )
    # Many n-grams share short contexts, so look up each distinct step once and join the results back.
    step_counts = (
        steps.select("depth", "key", "context")
        .distinct()
        .join(trie.nodes, ["depth", "context"])
    )
    step_counts = stage_to_storage(
        step_counts.join(trie.edges, ["depth", "key"], "left").drop("context")
    )
    window = "OVER (PARTITION BY gram ORDER BY depth DESC)"
    steps = with_columns(
        salted_join(steps, step_counts, ["depth", "key"], "gram", "left").fillna(0),
        is_coded=f"lag(count, 1, 0) {window} > 0",
        open_total=f"total - lag(excluded, 1, 0) {window}",
        escapes=_escape_count(f"symbols - lag(symbols, 1, 0) {window}"),
    )
    step_log_prob = f"""CASE WHEN count > 0 THEN log10(count / (open_total + escapes))
        ELSE if(escapes > 0, log10(escapes / (open_total + escapes)), 0)
            - if(depth = 0, log10({_ALPHABET_SIZE} - symbols), 0)
        END"""
    return (
        steps.filter("NOT is_coded")
        .groupBy("gram")
        .agg(*exprs(f"sum({step_log_prob}) AS price"))
    )


def _escape_count(remaining_symbols: str) -> str:
    """Build the SQL for a context's escape count: one per non-excluded symbol, or zero if it has seen every byte."""
    return f"if(symbols < {_ALPHABET_SIZE}, {remaining_symbols}, 0)"


def _explode_depths(ngrams: DataFrame, order: int) -> DataFrame:
    exploded = ngrams.selectExpr("*", f"explode(sequence(0, {order})) AS depth")
    return with_columns(exploded, key=_last_bytes("gram", "depth + 1"))


def _last_bytes(key: str, num_bytes: str) -> str:
    return f"{key} & (shiftleft(1L, 8 * ({num_bytes})) - 1)"
