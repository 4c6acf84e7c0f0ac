"""Tests for the corpus pipeline and its CLI. The insults are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from gaugeworks.llm.cli import main
from gaugeworks.llm.corpus import TABLES, stage_to_storage
from tests.llm.support import (
    to_multiset,
    make_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)

LEAKED_TEXT = prose(30, "item")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write clean documents 0-59 with a shared footer, plus toxic, duplicate, near-duplicate and contaminated ones."""
    texts = [
        f"{prose(3000 if doc_id == 1 else 60, doc_id)}\nAll rights reserved"
        for doc_id in range(60)
    ]
    texts += [f"{prose(60, doc_id)} you moron" for doc_id in range(60, 80)]
    texts += [
        prose(60, 0),
        prose(3000, 1) + " thanks",
        f"{prose(60, 99)} {LEAKED_TEXT}",
    ]
    tables = {
        "documents": [
            (doc_id, text, "en", "site", len(text)) for doc_id, text in enumerate(texts)
        ],
        "labels": [(doc_id, 1, int("moron" in texts[doc_id])) for doc_id in range(75)],
        "benchmark": [(0, LEAKED_TEXT)],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(
            spark.createDataFrame(rows, TABLES[name]).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_pipeline_outputs_only_clean_documents_cleaned_and_encoded(spark, corpus):
    result = run(spark, corpus)
    assert sorted(to_multiset(result, "doc_id").elements()) == [
        (doc_id,) for doc_id in range(60)
    ]
    checks = (
        "text NOT LIKE '%reserved%'",
        "n_chars = length(text)",
        "is_lossless",
        "element_at(ids, -1) = 2",
    )
    assert set(to_multiset(result, *checks)) == {(True,) * len(checks)}


def test_dedup_keeps_lowest_id_of_heavily_duplicated_page(spark, corpus):
    duplicated_texts = [
        prose(60, "one"),
        f"{prose(30, 'two')}\n \n{prose(30, 'three')}",
    ]
    texts = [
        *duplicated_texts * 3,
        *(f"{prose(60, doc_id)}\nAll rights reserved" for doc_id in range(6, 9)),
    ]
    rows = [
        (doc_id, text, "en", "site", len(text)) for doc_id, text in enumerate(texts)
    ]
    docs = make_df(spark, rows, TABLES["documents"])
    for name in ("line_dedup", "simhash_near_dedup"):
        docs = stage_to_storage(dict(STAGES)[name](spark, docs, corpus))
    expected = [
        *enumerate(duplicated_texts),
        *((doc_id, prose(60, doc_id)) for doc_id in range(6, 9)),
    ]
    assert sorted(to_multiset(docs, "doc_id", "text").elements()) == expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_stage_handles_edge_cases_and_preserves_columns(spark, corpus, rows):
    docs = make_df(
        spark, [(*row, None, None, None) for row in rows], TABLES["documents"]
    )
    docs = stage_to_storage(
        docs.selectExpr(
            "*",
            "1 AS score",
            "2 AS contaminated",
            "3 AS n_dropped",
            "map(1, 2) AS `a.b`",
        )
    )
    for _, stage in STAGES:
        result = stage_to_storage(stage(spark, docs, corpus))
        assert result.dtypes[: len(docs.columns)] == docs.dtypes
        assert stage is STAGES[-1][1] or result.columns == docs.columns
        assert preserves_conflicting_columns(result) if rows else result.isEmpty()


def test_cli_runs_job(spark, corpus, tmp_path):
    main(
        argv=["benchmark_leaks", "--data", corpus, "--output", str(tmp_path / "leaks")]
    )
    assert set(
        to_multiset(
            spark.read.parquet(str(tmp_path / "leaks")).filter("contaminated"), "doc_id"
        )
    ) == {(82,)}
