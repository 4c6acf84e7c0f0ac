"""Test distributed operators against simple single-task reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from gaugeworks.operators import joins, slicing
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.correlation import find_correlated_edges
from gaugeworks.operators.crossing import with_first_at_or_below
from gaugeworks.operators.joins import lookup_join, skew_checked_join
from gaugeworks.operators.moving import centred_means
from gaugeworks.operators.ordered import (
    Running,
    with_lag,
    with_row_number,
    with_running_aggregates,
)
from gaugeworks.operators.paging import pages, with_page_slots
from gaugeworks.operators.spans import consecutive_runs, merge_spans
from gaugeworks.session import default_settings
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: about half share one key, and a third of those share one timestamp."""
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 4 + [None, "", "é", f"rare-{row_id % 90}"]),
            rng.choice([500, rng.randrange(-1000, 1000), rng.randrange(-1000, 1000)]),
            rng.choice([None, rng.randrange(100)]),
        )
        for row_id in range(4000)
    ]
    return spark.createDataFrame(rows, "id BIGINT, key STRING, at BIGINT, value BIGINT")


@pytest.fixture(params=[4_000_000, 100], ids=["few slices", "many slices"])
def slice_rows(request, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICE_ROWS", request.param)


def window_spec_sql(partition_keys):
    return f"{'PARTITION BY key' if partition_keys else ''} ORDER BY at, id"


def compute_reference_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return sorted((node, root) for node, root in roots.items() if node != root)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("offset", [1, 4, 150])
def test_with_lag_matches_native_lag(events, slice_rows, keys, offset):
    expected_df = events.selectExpr(
        "*", f"lag(value, {offset}, value) OVER ({window_spec_sql(keys)})"
    )
    assert collect_sorted_tuples(
        with_lag(events, keys, ["at", "id"], ["value"], offset, default_to_own=True)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_native_window(events, slice_rows, keys):
    sparse_expr = "if(value > 97, id, NULL)"
    over_clause = f"OVER ({window_spec_sql(keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = events.selectExpr(
        "*",
        f"sum(value) {over_clause}",
        f"max({sparse_expr}) {over_clause}",
        f"last({sparse_expr}, true) {over_clause}",
    )
    aggregates = {
        "a": Running.total("value"),
        "b": Running.highest(sparse_expr),
        "c": Running.latest(sparse_expr),
    }
    assert collect_sorted_tuples(
        with_running_aggregates(events, keys, ["at", "id"], aggregates)
    ) == collect_sorted_tuples(expected_df)


def test_with_row_number_returns_sorted_rows(events, slice_rows):
    numbered_rows = with_row_number(events, [], ["at", "id"], "place").collect()
    assert [row.place for row in numbered_rows] == list(range(1, 4001))
    assert [(row.at, row.id) for row in numbered_rows] == collect_sorted_tuples(
        events, "at", "id"
    )


def test_hot_key_is_split_across_partitions(events):
    lagged_df = with_lag(events, ["key"], ["at", "id"], ["value"])
    partition_sizes = (
        lagged_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("previous_value"))
        .collect()
    )
    assert max(size for _, size, _ in partition_sizes) < 4000 / 5


@pytest.mark.parametrize("max_frame_rows", [0, 20, 10_000])
def test_centred_means_match_native_range_window(events, max_frame_rows):
    df = events.dropna(subset="key").selectExpr(
        "id",
        "key",
        "at",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '1' SECOND * at AS ts",
        "if(value = 99, 1e30D, value / 7) AS value",
    )
    reference_expr = "avg(value) OVER (PARTITION BY key ORDER BY at RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING)"
    means_df = centred_means(
        df, "key", "ts", "id", ["value"], 10_000_000, max_frame_rows
    )
    assert_same_rows(
        collect_sorted_tuples(means_df, "id", "value"),
        collect_sorted_tuples(df.selectExpr("id", reference_expr)),
    )


def test_first_threshold_crossing_matches_brute_force_search(events, slice_rows):
    points_df = events.dropna().withColumnRenamed("id", "point_id")
    probes_df = events.filter("id < 900").selectExpr(
        "id", "key", "at AS after", "id % 13 - 1 AS level"
    )
    points = collect_sorted_tuples(points_df, "key", "at", "value")
    expected = [
        (
            probe_id,
            min(
                (
                    ts
                    for k, ts, value in points
                    if k == key and ts > after and value <= threshold
                ),
                default=None,
            ),
        )
        for probe_id, key, after, threshold in collect_sorted_tuples(probes_df)
    ]
    assert (
        collect_sorted_tuples(
            with_first_at_or_below(probes_df, points_df, ["key"]), "id", "found_at"
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_consecutive_runs_merge_across_block_boundaries(spark, block_size):
    positions = [-6, -5, -4, -2, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 13, 14, 19]
    df = spark.createDataFrame(
        [("a", position, 1) for position in positions] + [("b", 9, 1)],
        ["key", "place", "n"],
    )
    runs_df = consecutive_runs(df, ["key"], "place", {"n": "sum"}, block_size)
    expected_a_runs = [
        (-6, -4, 3),
        (-2, -2, 1),
        (0, 8, 9),
        (10, 10, 1),
        (13, 14, 2),
        (19, 19, 1),
    ]
    assert collect_sorted_tuples(runs_df) == [
        ("a", *run) for run in expected_a_runs
    ] + [("b", 9, 9, 1)]


def test_merge_spans_handles_nested_intervals(spark):
    spans = [(1, 0, 100), (1, 10, 11), (1, 50, 51), (1, 105, 106), (1, 112, 113)]
    merged_df = merge_spans(
        spark.createDataFrame(spans, ["key", "span_start", "span_end"]), ["key"], 5, {}
    )
    assert collect_sorted_tuples(merged_df) == [(1, 0, 106), (1, 112, 113)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 1000], ids=["salted", "broadcast"])
def test_lookup_join_matches_native_join(
    spark, events, monkeypatch, how, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("", 3), (None, 4), ("absent", 5)], ["key", "found"]
    )
    assert collect_sorted_tuples(
        lookup_join(events, lookup_df, ["key"], "id", how)
    ) == collect_sorted_tuples(events.join(lookup_df, "key", how))


@pytest.mark.parametrize(("hot_key_rows", "is_salted"), [(1000, True), (4000, False)])
def test_join_is_salted_only_when_skewed(
    spark, events, monkeypatch, capsys, hot_key_rows, is_salted
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("", 3), (None, 4)], ["key", "found"]
    )
    joined_df = skew_checked_join(events, lookup_df, ["key"], "id", "left")
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == is_salted
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        events.join(lookup_df, "key", "left")
    )


def test_pagination_preserves_duplicate_rows(spark):
    df = spark.createDataFrame([(None,), ("a",), *[("b",)] * 5], ["name"])
    expected_slots = [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, "b"),
        (2, 1, "b"),
        (2, 2, "b"),
        (2, 3, "b"),
        (3, 1, None),
    ]
    assert (
        collect_sorted_tuples(with_page_slots(df, 3, copies_per_task=2))
        == expected_slots
    )
    assert collect_sorted_tuples(pages(df, 4), "page_no", "page_rows.name") == [
        (1, ["a", "b", "b", "b"]),
        (2, ["b", "b", None]),
    ]


@pytest.mark.parametrize("edges_per_batch", ["3", "10000"])
def test_connected_components_of_paths_stars_and_cycles(spark, edges_per_batch):
    rng = random.Random(2)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(path_nodes),
        *((250, leaf) for leaf in range(200, 300)),
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        assert collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, ["one", "other"]))
        ) == compute_reference_components(edges)


@pytest.mark.parametrize("max_block_series", [4, 256])
def test_correlated_edges_yield_same_components_as_all_pairs_search(
    spark, max_block_series
):
    rng = np.random.default_rng(3)
    loads = rng.normal(size=(5, 60))
    series = {}
    for i in range(40):
        ticks = range(start := int(rng.integers(45)), start + int(rng.integers(8, 16)))
        noisy_values = {
            tick: float(1e6 + loads[i % 5, tick] + rng.normal(scale=0.3))
            for tick in ticks
        }
        series[i % 2, f"name-{i % 37}"] = noisy_values
    series[0, "idle"] = series[0, "also idle"] = dict.fromkeys(range(50), 0.1)
    series[0, "wakes late"] = dict.fromkeys(range(50), 0.1) | {70: 5.0}
    series[0, "wakes later"] = dict.fromkeys(range(50), 0.1) | {80: 5.0}

    def is_correlated(left, right):
        x, y = (
            [values[tick] for tick in left.keys() & right.keys()]
            for values in (left, right)
        )
        return (
            len(x) >= 6
            and len(set(x)) > 1
            and len(set(y)) > 1
            and np.corrcoef(x, y)[0, 1] >= 0.9
        )

    same_host_pairs = [
        (a, b) for a, b in itertools.combinations(series, 2) if a[0] == b[0]
    ]
    reference_edges = [
        (a[1], b[1]) for a, b in same_host_pairs if is_correlated(series[a], series[b])
    ]
    points = [
        (*series_key, tick, value)
        for series_key, values in series.items()
        for tick, value in values.items()
    ]
    df = spark.createDataFrame(points, ["host", "name", "tick", "value"])
    assert reference_edges
    assert compute_reference_components(
        collect_sorted_tuples(
            find_correlated_edges(df, "host", 0.9, 6, max_block_series)
        )
    ) == compute_reference_components(reference_edges)
