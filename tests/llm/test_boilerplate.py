"""Tests for removing boilerplate lines repeated across a site's pages."""

from collections import Counter

import duckdb

from gaugeworks.llm.boilerplate import drop_boilerplate
from gaugeworks.llm.jobs import texts_without_boilerplate
from gaugeworks.operators import joins
from gaugeworks.registry import load_reference_sql
from tests.llm.support import (
    to_multiset,
    make_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)

PAGE_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def test_sample_matches_reference_sql_with_and_without_broadcast(
    spark, sample_data, monkeypatch
):
    data_dir = str(sample_data / "sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = Counter(
        connection.sql(load_reference_sql(texts_without_boilerplate)).fetchall()
    )
    assert any(n_dropped for *_, n_dropped in expected)
    assert to_multiset(texts_without_boilerplate(spark, data_dir), "*") == expected
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    assert to_multiset(texts_without_boilerplate(spark, data_dir), "*") == expected


def test_line_frequency_counts_pages_relative_to_site_size(spark):
    rows = [
        (n, f"menu \r\n\nown {n}\nmenu" if n < 3 else "half\nhalf\nhalf", "small")
        for n in range(5)
    ]
    rows += [(10 + n, "menu" if n < 3 else "other", "large") for n in range(6)]
    rows += [(20, "footer", None), (21, "footer\nrest", None)]
    result = drop_boilerplate(
        make_df(spark, rows, PAGE_SCHEMA), max_ratio=0.5, min_pages=2
    )
    results_by_id = {
        row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in result.collect()
    }
    assert results_by_id[0] == ("\nown 0", 4, 2)
    assert results_by_id[3] == ("half\nhalf\nhalf", 3, 0)
    assert results_by_id[10] == ("menu", 1, 0)
    assert (results_by_id[20], results_by_id[21]) == (("", 1, 1), ("rest", 2, 1))


def test_removes_many_boilerplate_lines_from_long_pages(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(30_000))
    rows = [(n, f"{boilerplate}\nown {n}", "site") for n in range(3)]
    assert set(
        to_multiset(drop_boilerplate(make_df(spark, rows, PAGE_SCHEMA)), "text")
    ) == {("own 0",), ("own 1",), ("own 2",)}


def test_preserves_edge_case_rows_and_treats_three_copies_as_boilerplate(spark):
    result = drop_boilerplate(
        make_df(spark, [(*row, None) for row in make_edge_case_rows()], PAGE_SCHEMA)
    )
    assert to_multiset(result, "doc_id", "text") == Counter(
        (n, "" if text == prose(40, 7) else text) for n, text in make_edge_case_rows()
    )
    assert preserves_conflicting_columns(result)
    assert drop_boilerplate(make_df(spark, [], PAGE_SCHEMA)).collect() == []
