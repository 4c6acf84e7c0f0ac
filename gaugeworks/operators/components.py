"""Connected components of a graph."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeworks.functions import exprs
from gaugeworks.operators.joins import salted_join
from gaugeworks.workspace import drop_results, materialize, short_lived_results


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of an edge list (`one`, `other`) to its `root`, the minimum node in its component.

    Roots have no output row of their own. Large-star and small-star steps alternate until every component
    is a star around its minimum node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    This converges in few iterations even for long chains, and never collects the edges of a high-degree
    node in a single task.
    """
    edges = edges_df.filter("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    with short_lived_results(keep_last=True) as results:
        edges = materialize(
            edges.distinct().mapInArrow(_build_local_stars, edges.schema)
        )
        while not _is_star_forest(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
            drop_results(results, keep=1)
    return edges.selectExpr("high AS node", "low AS root")


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each batch's edges into stars with union-find. Preserves components and speeds up convergence."""
    for batch in batches:
        parents = {}
        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(_root(parents, node) for node in edge)
            parents[high] = low
        star_edges = [
            {"high": node, "low": _root(parents, node)}
            for node in parents
            if parents[node] != node
        ]
        yield pa.RecordBatch.from_pylist(star_edges, batch.schema)


def _root(parents: dict[Hashable, Hashable], node: Hashable) -> Hashable:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parents[node]
    return node


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    ).groupBy("node")
    return (
        endpoints.agg(*exprs("any(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        salted_join(edges, minima, ["low"], "high", "left")
        .selectExpr("high", "nvl(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _get_min_neighbours(edges), ["high"], "low")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
