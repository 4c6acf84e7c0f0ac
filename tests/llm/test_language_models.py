"""Tests comparing PPM and unigram scores with textbook reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import keyed_sums
from gaugeworks.llm.hash_table import build_table, look_up
from gaugeworks.llm.ppm import ppm_scores, train_ppm
from gaugeworks.llm.unigram import unigram_scores
from gaugeworks.operators import joins
from tests.llm.support import make_df, make_edge_case_rows, prose
from tests.support import assert_same_rows

TRAINING_ROWS = [(n, prose(60, n)) for n in range(5, 12)] + [
    (None, None),
    (3, "Two words"),
    (3, "Two words"),
]


def symbols(text):
    return b" ".join((text or "").encode().lower().split()) + b"\xff"


def build_reference_ppm(training_rows, order):
    """Return a `probability(context, symbol)` function that applies PPM escapes and exclusions step by step."""
    trie = defaultdict(Counter)
    for _, text in training_rows:
        data = b"\xff" * order + symbols(text)
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                trie[data[pos - depth : pos]][data[pos]] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                candidate: n
                for candidate, n in trie.get(context[start:], {}).items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return probability


def test_reference_ppm_probabilities_sum_to_one():
    probability = build_reference_ppm(TRAINING_ROWS, 3)
    for context in (b"the", b"\xff\xff\xff", b"zzz", b"z t"):
        assert sum(
            probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "broadcast_keys", "hot_rows"),
    [(5, 2**19, 10**6), (2, 20, 1000), (0, 0, 10**6)],
)
def test_ppm_matches_reference_across_join_strategies(
    spark, monkeypatch, order, broadcast_keys, hot_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(keyed_sums, "BROADCAST_KEYS", broadcast_keys)
    probability = build_reference_ppm(TRAINING_ROWS, order)
    expected = []
    rows = make_edge_case_rows() if order < 5 else make_edge_case_rows()[:-1]
    for doc_id, text in rows:
        data = b"\xff" * order + symbols(text)
        ngram_counts = Counter(
            (data[pos - order : pos], data[pos]) for pos in range(order, len(data))
        )
        expected.append(
            (
                doc_id,
                math.fsum(
                    n * math.log10(probability(*ngram))
                    for ngram, n in ngram_counts.items()
                ),
            )
        )
    scores = ppm_scores(
        make_df(spark, rows), train_ppm(make_df(spark, TRAINING_ROWS), order)
    )
    assert_same_rows(
        [tuple(row) for row in scores.select("doc_id", "score").collect()], expected
    )


@pytest.mark.parametrize("broadcast_keys", [2**19, 5])
def test_unigram_scores_match_add_one_smoothing(spark, monkeypatch, broadcast_keys):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    monkeypatch.setattr(keyed_sums, "BROADCAST_KEYS", broadcast_keys)
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    expected = []
    for doc_id, text in make_edge_case_rows():
        frequencies = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                len(frequencies) - frequencies.count(0),
                counts.total(),
                score,
            )
        )
    scores = unigram_scores(
        make_df(spark, make_edge_case_rows()), make_df(spark, TRAINING_ROWS)
    ).collect()
    assert_same_rows([(doc.doc_id, *rest) for doc, *rest in scores], expected)


def test_empty_tables(spark):
    untrained_model = train_ppm(make_df(spark, []))
    assert ppm_scores(
        make_df(spark, [(1, "abc")]), untrained_model
    ).first().bits_per_byte == pytest.approx(8)
    assert ppm_scores(make_df(spark, []), untrained_model).collect() == []
    assert unigram_scores(make_df(spark, []), make_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(-3, 3)))
def test_hash_table_finds_exactly_the_inserted_keys(keys, probe_keys):
    values = {key: index + 1 for index, key in enumerate(keys)}
    table = build_table(
        np.fromiter(values, np.int64), np.fromiter(values.values(), np.int32)
    )
    found_values, found_mask = look_up(table, np.array([*keys, *probe_keys], np.int64))
    assert found_values.tolist() == [values.get(key, 0) for key in (*keys, *probe_keys)]
    assert found_mask.tolist() == [key in values for key in (*keys, *probe_keys)]
