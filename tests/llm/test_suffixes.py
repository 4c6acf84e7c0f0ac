"""Tests for exact substring deduplication against a brute-force index of all byte windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm.suffixes import ranges, remove_repeats
from gaugeworks.llm.suffixes.anchors import SuffixLayout
from gaugeworks.llm.suffixes.multikey import multikey_quicksort
from gaugeworks.llm.tasks import to_utf8
from tests.llm.support import (
    make_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    results = Counter()
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[
            doc_id,
            retained_bytes,
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
        ] += 1
    return results


def outcome(result):
    return Counter(
        (row.doc_id, bytes(row.kept), len(row.removed)) for row in result.collect()
    )


def make_overlapping_texts(count, seed):
    """Generate texts sharing substrings of varying lengths, many at or near the minimum match length."""
    rng = random.Random(seed)
    source = prose(150, seed) + "ab" * 60 + "z" * 90
    rows = []
    for doc_id in rng.sample(range(10 * count), count):
        starts = [rng.randrange(len(source)) for _ in range(4)]
        parts = [
            source[start : start + rng.choice([20, 47, 48, 49, 50, 51, 70, 200])]
            for start in starts
        ]
        rows.append(
            (
                doc_id,
                "".join(part + prose(rng.randrange(6), rng.random()) for part in parts),
            )
        )
    return rows


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**64 - 1])] * 3), max_size=60))
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(rows):
    order, lcp_lengths = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    sorted_rows = [rows[index] for index in order]
    assert sorted_rows == sorted(rows) and sorted(order) == list(range(len(rows)))
    expected = [
        max(n for n in range(4) if left[:n] == right[:n])
        for left, right in zip(sorted_rows, sorted_rows[1:])
    ]
    assert lcp_lengths[1:].tolist() == expected


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(50, 250_000), (50, 64), (16, 2000), (67, 200)]
)
def test_removes_duplicate_windows_regardless_of_partition_boundaries(
    spark, length, bucket_suffixes
):
    rows = make_overlapping_texts(150, length)
    assert outcome(
        remove_repeats(make_df(spark, rows), length, bucket_suffixes)
    ) == brute_force(rows, length)


def test_multilevel_partitioning_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_FAN_OUT", 3)
    rows = make_overlapping_texts(60, 1)
    assert outcome(
        remove_repeats(make_df(spark, rows), bucket_suffixes=64)
    ) == brute_force(rows, 50)


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(map(chr, range(40, 120)))
    rows = [(1, text[:40]), (2, text[40:]), (3, text)]
    assert (
        outcome(remove_repeats(make_df(spark, rows).coalesce(1)))[3, text.encode(), 0]
        == 1
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    rows = [(doc_id, "x" * 80) for doc_id in range(2000)]
    texts = (
        make_df(spark, rows)
        .selectExpr("doc_id", "0L AS variant", "text")
        .withColumn("text", to_utf8())
    )
    sizes = (
        ranges.partition_suffixes(texts, SuffixLayout(50), 2000)
        .groupBy("bucket")
        .sum("size")
        .toDF("bucket", "size")
    )
    assert sizes.selectExpr("max(size) / sum(size)").first()[0] < 0.25
    assert outcome(
        remove_repeats(make_df(spark, rows), bucket_suffixes=2000)
    ) == brute_force(rows, 50)


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9, prose(30, 9) + prose(30, 10)),
        (8, prose(40, 7)),
    ]
    result = remove_repeats(make_df(spark, rows))
    assert outcome(result) == brute_force(rows, 50)
    assert preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert remove_repeats(make_df(spark, [])).collect() == []
