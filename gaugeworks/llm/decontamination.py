"""Detect benchmark items in documents, even with numbers, names and units substituted. Implemented in Spark SQL.

Both sides are normalized to templates: lowercase words, with a typed placeholder for each *slot*. Sliding windows over
the templates are joined by hash. Matches at the same offset between an item and a document form an alignment, which is
valid if its slots map consistently: a question about Tom and Tom's sister doesn't match one about Ann and Bob's sister.

A window made up almost entirely of slots would match any list of numbers or names. It is joined on its literal tokens
instead, and on its template only where it extends an alignment anchored by a window with more words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, explode, inline

from gaugeworks.functions import exprs, quoted, with_columns, with_column_evaluated_once
from gaugeworks.llm.corpus import (
    ROW_KEY,
    stash_input_columns,
    stage_to_storage,
    restore_input_columns,
)
from gaugeworks.operators.joins import broadcast_if_small, lookup_join

# English numbers that are commonly spelled out.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve fifteen twenty thirty forty fifty sixty "
    "hundred thousand million"
).split()
# Words treated as units when they follow a number, with an optional plural s.
UNITS = (
    "mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile mph "
    "mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup "
    "ms sec second min minute h hr hour day week month year "
    "cent dollar euro yen usd eur percent degree watt kw kwh volt kb mb gb"
).split()

_TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[\p{Sc}%°]"
_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"
# Each pattern replaces one whole token and assumes that every token is surrounded by spaces.
_QUANTITY_SLOTS = (
    (rf" (?:[0-9][^ ]*|(?i:{'|'.join(NUMBER_WORDS)}))(?= )", _NUMBER),
    (rf" (?:[\p{{Sc}}%°]|(?<={_NUMBER} )(?i:(?:{'|'.join(UNITS)})s?))(?= )", _UNIT),
)
_NAME_SLOT = r" \p{Lu}\p{Ll}[^ ]*"
# Three capitalized words in one sentence, separated only by short words. In title case, capitals may not mark names.
_TITLE_CASE = r"\p{Lu}\p{Ll}++(?:[^\p{L}.!?\n]++(?:\p{L}{1,4}+[^\p{L}.!?\n]++){0,2}?\p{Lu}\p{Ll}++){2}"

# Items with fewer tokens, and window templates with fewer words, are too generic to match reliably.
_MIN_ITEM_TOKENS, _MIN_WINDOW_WORDS = 5, 3
# Caps the Bloom filter at 2^20 64-bit words, regardless of benchmark size.
_BLOOM_WORD_INDEX_BITS = 20


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.7,
    min_words: int = 13,
) -> DataFrame:
    """Annotate each document with the `benchmark` items (`item_id`, `text`) it contains.

    A document contains an item if matching windows of `window` tokens cover `min_coverage` of the item's tokens, or
    at least `min_words` unchanged tokens. An item shorter than the window must match in full; items with under five
    tokens or null text never match. Punctuation, whitespace and case are ignored. Capitalized words are treated as
    names, so in an all lowercase, uppercase or title case copy only numbers and units may differ. If an alignment's
    slots are inconsistent, only its windows with unchanged slots count. An item with no window of three non-slot
    words, such as a plain arithmetic expression, is matched on its literal values, so these must be unchanged.

    Adds `contaminated`, the sorted `item_ids`, their maximum `coverage` (0 if there are none) and `reparameterised`,
    which is true if any item matched with changed slots. Null and empty texts are never flagged, and an empty
    benchmark flags nothing; duplicate items count once. Each row is evaluated on its full text regardless of its id.
    Other columns pass through unless they share a name with one of the four added columns.
    """
    item_windows_df = stage_to_storage(_build_benchmark_windows(benchmark, window))
    stashed_df = stash_input_columns(docs, doc=ROW_KEY)
    widths = [
        row.width for row in item_windows_df.select("width").distinct().collect()
    ] or [window]
    templates_df = _build_templates(
        docs.selectExpr(f"{ROW_KEY} AS doc", "text"),
        f"string(text) RLIKE {quoted(_TITLE_CASE)}",
    )
    doc_windows_df = _apply_bloom_filter(
        _hash_windows(templates_df, f"array({', '.join(map(str, widths))})"),
        item_windows_df,
    )
    doc_windows_df = doc_windows_df.selectExpr(
        "doc", "hash", "start AS doc_start", "slice(tokens, start, width) AS found"
    )
    matches_df = _match_windows(stage_to_storage(doc_windows_df), item_windows_df)

    leaks_df = _compute_coverage(_compute_alignments(matches_df)).filter(
        (col("coverage") >= min_coverage) | (col("words") >= min_words)
    )
    contamination_df = leaks_df.groupBy("doc").agg(
        *exprs(
            "sort_array(collect_set(item.item_id)) AS ids",
            "max(coverage) AS best",
            "any(changed) AS changed",
        )
    )
    return restore_input_columns(
        stashed_df.join(
            broadcast_if_small(stage_to_storage(contamination_df)), "doc", "left"
        ),
        contaminated="best IS NOT NULL",
        item_ids="nvl(ids, array())",
        coverage="nvl(best, 0)",
        reparameterised="nvl(changed, false)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the rows flagged by `with_contamination` and return the rest unchanged."""
    annotated_df = with_contamination(
        stash_input_columns(docs, doc_id="doc_id", text="text"), benchmark, **thresholds
    )
    return restore_input_columns(annotated_df.filter("NOT contaminated"))


def _build_templates(texts_df: DataFrame, also_without_names: str) -> DataFrame:
    """Replace `text` with two equal-length arrays, `tokens` and `template`.

    Texts matching the SQL predicate `also_without_names` get a second row in which names are not masked.
    """
    texts_df = with_columns(
        texts_df,
        has_names=f"explode(if({also_without_names}, array(true, false), array(true)))",
    )
    tokens_df = with_column_evaluated_once(
        texts_df, "tokens", f"regexp_extract_all(string(text), {quoted(_TOKEN)}, 0)"
    ).drop("text")
    template_expr = "concat(' ', concat_ws(' ', tokens), ' ')"
    for pattern, placeholder in _QUANTITY_SLOTS:
        template_expr = (
            f"regexp_replace({template_expr}, {quoted(pattern)}, ' {placeholder}')"
        )
    template_expr = f"regexp_replace({template_expr}, {quoted(_NAME_SLOT)}, if(has_names, ' {_NAME}', '$0'))"
    return with_column_evaluated_once(
        tokens_df, "template", f"split(trim(lower({template_expr})), ' ')"
    )


def _hash_windows(templates_df: DataFrame, widths_expr: str) -> DataFrame:
    """Return one row per `width` and 1-based `start`, with the `hash` of that template window.

    A window with too few non-slot words to be `wordy` gets a second, `literal` row hashed on its lowercase tokens.
    """
    slots_df = with_column_evaluated_once(
        templates_df, "is_slot", "transform(template, token -> startswith(token, '<'))"
    )
    widths_df = slots_df.withColumn("width", explode(F.expr(widths_expr))).filter(
        "size(tokens) >= width"
    )
    starts_df = widths_df.withColumn(
        "start", F.expr("explode(sequence(1, size(tokens) - width + 1))")
    )
    word_count_expr = "size(array_remove(slice(is_slot, start, width), true))"
    windows_df = with_columns(
        starts_df, wordy=f"{word_count_expr} >= {_MIN_WINDOW_WORDS}"
    )
    windows_df = with_columns(
        windows_df, literal="explode(if(wordy, array(false), array(false, true)))"
    )
    literal_expr = "lower(array_join(slice(tokens, start, width), ' '))"
    return with_columns(
        windows_df,
        hash=f"if(literal, xxhash64({literal_expr}), xxhash64(slice(template, start, width)))",
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build the windows of every item. Items are also indexed with names unmasked, to match uniformly cased copies."""
    items_df = benchmark.selectExpr(
        "named_struct('item_id', item_id, 'digest', xxhash64(text)) AS item", "text"
    )
    templates_df = _build_templates(items_df, also_without_names="true")
    windows_df = _hash_windows(
        templates_df.filter(f"size(tokens) >= {_MIN_ITEM_TOKENS}"),
        f"array(least({window}, size(tokens)))",
    )
    return windows_df.selectExpr(
        *(
            "hash",
            "wordy",
            "literal",
            "item",
            "start",
            "width",
            "size(tokens) AS item_tokens",
        ),
        *(
            "slice(template, start, width) AS pattern",
            "slice(tokens, start, width) AS original",
        ),
    ).distinct()


def _apply_bloom_filter(
    doc_windows_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Prune nearly all non-matching windows with a bounded-size Bloom filter before they are written or shuffled."""
    bloom_exprs = {
        "word": f"hash >>> {64 - _BLOOM_WORD_INDEX_BITS}",
        "bits": "1L << int(hash & 63) | 1L << int(hash >> 6 & 63)",
    }
    bloom_df = (
        with_columns(item_windows_df, **bloom_exprs)
        .groupBy("word")
        .agg(bit_or("bits").alias("set_bits"))
    )
    return (
        with_columns(doc_windows_df, **bloom_exprs)
        .join(broadcast(bloom_df), "word")
        .filter("bits & set_bits = bits")
    )


def _match_windows(doc_windows_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Join document windows to item windows.

    `wordy` and `literal` windows match at any position. Ambiguous windows match only at the offset of a `wordy` match.
    """
    matches_df = lookup_join(
        doc_windows_df, item_windows_df.filter("wordy OR literal"), ["hash"], "doc"
    )
    ambiguous_df = item_windows_df.filter("NOT (wordy OR literal)")
    if ambiguous_df.isEmpty():
        return matches_df
    offsets_df = (
        matches_df.filter("wordy")
        .selectExpr("doc", "item", "doc_start - start AS shift")
        .distinct()
    )
    candidates_df = with_columns(
        lookup_join(offsets_df, ambiguous_df, ["item"], "doc"),
        doc_start="start + shift",
    ).drop("shift")
    return matches_df.unionByName(
        candidates_df.join(doc_windows_df, ["doc", "doc_start", "hash"])
    )


def _compute_alignments(matches_df: DataFrame) -> DataFrame:
    """Compute the `covered` item tokens, and whether any slots `changed`, per document, item and offset."""
    cell_expr = "named_struct('place', start + i, 'kind', kind, 'was', lower(original[i]), 'now', lower(found[i]))"
    cells_df = with_column_evaluated_once(
        matches_df, "cells", f"transform(pattern, (kind, i) -> {cell_expr})"
    )
    cells_df = with_columns(
        cells_df,
        shift="doc_start - start",
        verbatim="forall(cells, cell -> cell.was = cell.now)",
    )
    cells_df = cells_df.select(
        "doc",
        "item",
        "item_tokens",
        "shift",
        "verbatim",
        explode("cells").alias("cell"),
    )
    alignments_df = cells_df.groupBy("doc", "item", "item_tokens", "shift").agg(
        *exprs(
            "collect_set(cell) AS cells",
            "collect_set(if(verbatim, cell, NULL)) AS verbatim_cells",
        )
    )
    # Equal values must map to equal values, and distinct names must map to distinct names.
    names_expr = f"filter(cells, cell -> cell.kind = '{_NAME}')"
    is_consistent = f"{_has_functional_dependency('cells', 'was', 'now')} AND {_has_functional_dependency(names_expr, 'now', 'was')}"
    covered_df = with_columns(
        alignments_df, covered=f"if({is_consistent}, cells, verbatim_cells)"
    )
    return with_columns(
        covered_df, changed="exists(covered, cell -> cell.was != cell.now)"
    )


def _has_functional_dependency(cells: str, determinant: str, dependent: str) -> str:
    """Check that cells with the same kind and `determinant` field also have the same `dependent` field."""
    key_expr = f"struct(cell.kind, cell.{determinant})"
    pair_expr = f"struct(cell.kind, cell.{determinant}, cell.{dependent})"
    return " = ".join(
        f"size(array_distinct(transform({cells}, cell -> xxhash64({expr}))))"
        for expr in (key_expr, pair_expr)
    )


def _compute_coverage(alignments_df: DataFrame) -> DataFrame:
    """Compute token coverage and the unchanged token count per document and item, across all alignments."""
    cells_df = alignments_df.select(
        "doc", "item", "item_tokens", "changed", inline("covered")
    )
    return cells_df.groupBy("doc", "item").agg(
        *exprs(
            "size(collect_set(place)) / max(item_tokens) AS coverage",
            "size(collect_set(if(was = now, place, NULL))) AS words",
            "any(changed) AS changed",
        )
    )
