"""Jobs over the call graph: components, distance from fraud numbers, heavy callers.

Nodes and links come from the whole call table; the iteration itself lives in
:mod:`sluice.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import number_tail
from sluice.operators.graph import bfs_distances, connected_components, undirected_edges
from sluice.operators.sketches import heavy_hitters


def _usable(c) -> "F.Column":
    return c.isNotNull() & (c != "")


def call_graph_components(calls: DataFrame) -> DataFrame:
    """Every number with the least number of its connected component and the component size.

    Numbers are taken exactly as stored; calls link their two ends regardless of direction.
    """
    a, b = F.col("calling_number"), F.col("called_number")
    nodes = (calls.select(F.explode(F.array(a, b)).alias("node")).where(_usable(F.col("node"))).distinct())
    links = undirected_edges(calls.where(_usable(a) & _usable(b)), "calling_number", "called_number")
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("number"), "component", "size")


def fraud_contact_distance(calls: DataFrame, fraud_numbers: DataFrame) -> DataFrame:
    """Least number of call hops from any listed fraud number to each reachable number.

    A node is the last 11 characters of a non-empty number, so prefixed and plain forms of
    a number meet; every listed number is a seed at distance 0.
    """
    a, b = number_tail("calling_number"), number_tail("called_number")
    ends = calls.select(a.alias("a"), b.alias("b")).where(_usable(F.col("a")) & _usable(F.col("b")))
    links = undirected_edges(ends)
    seeds = (fraud_numbers.where(_usable(F.col("phonenum")))
             .select(number_tail("phonenum").alias("node")))
    return bfs_distances(seeds, links).select(F.col("node").alias("number"), "distance")


def approx_heavy_callers(calls: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Calling numbers making at least ``support`` of all calls, with estimated counts, in one pass."""
    hh = heavy_hitters(calls, "calling_number", support, error)
    return hh.select(F.col("value").alias("calling_number"), F.col("est").alias("est_calls"))
