"""Tests for benchmark contamination detection. All questions are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from gaugeworks.llm.decontamination import drop_contaminated, with_contamination
from gaugeworks.llm.jobs import benchmark_leaks
from gaugeworks.operators import joins
from tests.llm.support import (
    to_multiset,
    make_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"
TEMPLATE = "{0} walks {3} {5} to school while {1} walks {4} {6}. How much farther does {2} walk than the other child?"
QUESTION = TEMPLATE.format("Tom", "Ann", "Tom", 5, 3, "km", "km")


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_slot_substitutions_match_only_when_consistent(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected = {
        QUESTION: (True, False),
        QUESTION.upper(): (True, False),
        QUESTION.title(): (True, False),
        TEMPLATE.format("Tom", "Ann", "Tom", 9, 4, "miles", "miles").title(): (
            True,
            True,
        ),
        "What Is the Square Root of 64?": (True, True),
        "What Is the Cube Root of 64?": (False, False),
        QUESTION.lower().replace(" ", " |\n"): (True, False),
        TEMPLATE.format(
            "Priya", "Émile", "Priya", "1,200.5", "seven", "miles", "miles"
        ): (True, True),
        TEMPLATE.format("Priya", "Omar", "Chen", 5, 3, "km", "km"): (False, False),
        TEMPLATE.format("Omar", "Omar", "Omar", 8, 2, "km", "km"): (False, False),
        TEMPLATE.format("Priya", "Omar", "Priya", 8, 2, "km", "hours"): (False, False),
        "walk than the other child": (False, False),
        "what is the square root of 81": (True, True),
    }
    docs = make_df(
        spark,
        [
            (n, f"{prose(20, n)} {text} {prose(20, -n)}")
            for n, text in enumerate(expected)
        ],
    )
    benchmark = make_df(
        spark, [(1, QUESTION), (2, "What is the square root of 49?")], ITEM_SCHEMA
    )
    rows = with_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert (
        dict(zip(expected, ((row.contaminated, row.reparameterised) for row in rows)))
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_mostly_numeric_items_are_matched_in_full(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = [
        "Sort the following numbers in ascending order: 42, 7, 19, 88, 3, 56, 71, 24, 65, 10, 93, 38.",
        "Find the median of 3, 8, 12, 15, 21, 22, 30, 41, 44, 50.",
        "What is 128 + 347 - 96?",
    ]
    other_numbers = ", ".join(map(str, range(100, 112)))
    no_match = ([], 0, False)
    case_transforms = (str, str.lower, str.upper, str.title)
    expected = {
        transform(item): ([n], 1, False)
        for n, item in enumerate(items)
        for transform in case_transforms
    } | {
        f"Sort the following numbers in ascending order: {other_numbers}.": (
            [0],
            1,
            True,
        ),
        f"Sort the following numbers in ascending order: 1, 2 and then see the pages {other_numbers}.": no_match,
        other_numbers: no_match,
        "What is 1 + 2 - 3?": no_match,
    }
    docs = make_df(
        spark,
        [
            (n, f"{prose(20, n)} {text} {prose(20, -n)}")
            for n, text in enumerate(expected)
        ],
    )
    rows = (
        with_contamination(docs, make_df(spark, list(enumerate(items)), ITEM_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(
            zip(
                expected,
                ((row.item_ids, row.coverage, row.reparameterised) for row in rows),
            )
        )
        == expected
    )


def test_drops_long_excerpts_and_edited_copies_but_keeps_short_excerpts(spark):
    item_tokens = prose(60, 1).split()
    item_tokens[25] = "Name"
    excerpts = [
        item_tokens[20:33],
        item_tokens[20:32],
        [*item_tokens[:10], "new", "words", *item_tokens[10:20], *item_tokens[21:30]],
    ]
    docs = make_df(spark, [(n, " ".join(tokens)) for n, tokens in enumerate(excerpts)])
    assert to_multiset(
        drop_contaminated(
            docs, make_df(spark, [(1, " ".join(item_tokens))], ITEM_SCHEMA)
        ),
        "doc_id",
    ) == {(1,): 1}


def test_sample_matches_substring_search_for_full_items(spark, sample_data):
    def load_normalized_texts(table_name):
        rows = zip(
            *pq.read_table(sample_data / "sf0.01" / f"{table_name}.parquet")
            .to_pydict()
            .values()
        )
        return [
            (key, " ".join(re.findall(r"\w+", text.lower()))) for key, text, *_ in rows
        ]

    items = load_normalized_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in load_normalized_texts("documents")
        for item_id, item_text in items
        if item_text in text
    }
    result = benchmark_leaks(spark, str(sample_data / "sf0.01"))
    assert (
        expected and set(to_multiset(result, "doc_id", "explode(item_ids)")) == expected
    )


def test_handles_edge_case_rows(spark):
    items = [
        (1, prose(40, 7)),
        (1, prose(40, 7)),
        (None, prose(30, 10)),
        (2, None),
        (3, ""),
        (4, "Two words"),
    ]
    result = with_contamination(
        make_df(spark, make_edge_case_rows()), make_df(spark, items, ITEM_SCHEMA)
    )
    assert to_multiset(result.filter("contaminated"), "doc_id", "size(item_ids)") == {
        (7, 1): 2,
        (-9, 1): 1,
        (None, 0): 1,
    }
    assert result.count() == len(make_edge_case_rows())
    assert preserves_conflicting_columns(result)


def test_empty_tables(spark):
    assert (
        with_contamination(
            make_df(spark, []), make_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_df(spark, [(1, QUESTION)]), make_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
