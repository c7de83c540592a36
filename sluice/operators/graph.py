"""Iterative graph operators over an edge DataFrame: connected components and BFS distances.

Both iterate joins until nothing changes, with a scalar count per round as the only
value returned to the driver. Each round's state is checkpointed to the session's
checkpoint folder (``spark.checkpoint.dir``, a shared folder on a cluster), which cuts the
growing lineage and lets a lost executor's work be recovered from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import saved


def undirected_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Distinct ``(src, dst)`` pairs in both directions, without self-loops or NULL ends."""
    e = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    both = e.select(F.col(a).alias("src"), F.col(b).alias("dst")).unionByName(
        e.select(F.col(b).alias("src"), F.col(a).alias("dst")))
    return both.distinct()


class _SplitEdges:
    """Edges split by how many of them leave their source, so a hub never lands in one task.

    A source with more than ``hot_fraction`` of all edges is hot; there are at most
    ``1 / hot_fraction`` such sources (degrees sum to the edge count), which bounds the
    broadcast of their values. Hot edges are spread by target and joined to the broadcast
    hot values; the other edges stay partitioned by source and join the values by a
    co-partitioned shuffle join.
    """

    def __init__(self, edges: DataFrame, hot_fraction: float = 0.001):
        base = saved(edges.repartition("src"))
        cut = max(int(base.count() * hot_fraction), 1)
        # Degrees are counted on the source-partitioned copy, so this needs no shuffle.
        hot = saved(base.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")).where(F.col("_deg") > cut)
                    .select(F.col("src").alias("_hot")))
        self.hot = hot if hot.limit(1).count() else None
        if self.hot is None:
            self.hot_edges, self.cold_edges = None, base
            return
        on_hot = F.col("src") == F.col("_hot")
        self.hot_edges = saved(base.join(F.broadcast(self.hot), on_hot, "left_semi").repartition("dst"))
        # An anti join with a broadcast side keeps the source partitioning of ``base``.
        self.cold_edges = base.join(F.broadcast(self.hot), on_hot, "left_anti")

    def join_sources(self, values: DataFrame) -> DataFrame:
        """``values`` keyed by ``src`` joined to every edge leaving that source."""
        cold = self.cold_edges.join(values, "src")
        if self.hot is None:
            return cold
        hot_values = values.join(F.broadcast(self.hot), F.col("src") == F.col("_hot"), "left_semi")
        return cold.unionByName(self.hot_edges.join(F.broadcast(hot_values), "src"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the least node of its component: ``node, component``.

    Min-label propagation with pointer jumping: each round a node takes the least label
    among itself and its neighbours, then the previous label of that label. Labels only
    decrease and always name a member of the component, so the loop ends when a round
    changes no label. ``edges`` are undirected ``src, dst`` pairs (see
    :func:`undirected_edges`); ``nodes`` has a ``node`` column, and every edge end is a
    node too. The rounds run on order-preserving ``long`` ids (see :func:`_ordered_ids`),
    which keeps the per-round aggregation hash-based whatever the node type; the least id
    of a component is the id of its least node. Hub nodes are joined through a bounded
    broadcast (see :class:`_SplitEdges`); the label join is left to AQE's skew-join
    splitting, since a large component shares one label.
    """
    edges = saved(edges.select("src", "dst"))
    ids = _ordered_ids(nodes.select("node").unionByName(edges.select(F.col("dst").alias("node")))
                       .unionByName(edges.select(F.col("src").alias("node"))))
    src_id = ids.select(F.col("node").alias("src"), F.col("id").alias("_s"))
    dst_id = ids.select(F.col("node").alias("dst"), F.col("id").alias("_d"))
    e = _SplitEdges(edges.join(src_id, "src").join(dst_id, "dst")
                    .select(F.col("_s").alias("src"), F.col("_d").alias("dst")))
    labels = ids.select(F.col("id").alias("node"), F.col("id").alias("label"))
    no_label = F.lit(None).cast("long")
    for _ in range(max_rounds):
        # The node's own row carries its old label along, so a change is seen without a join.
        offered = (e.join_sources(labels.withColumnRenamed("node", "src"))
                   .select(F.col("dst").alias("node"), "label", no_label.alias("old")))
        own = labels.select("node", "label", F.col("label").alias("old"))
        best = own.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = saved(best.join(hop, "label", "left")
                       .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"), "old")
                       .withColumn("changed", F.col("label") != F.col("old")))
        labels = jumped.select("node", "label")
        if jumped.where("changed").limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    names = ids.select(F.col("id").alias("node_id"), F.col("node"))
    component = ids.select(F.col("id").alias("label"), F.col("node").alias("component"))
    return (labels.withColumnRenamed("node", "node_id").join(names, "node_id")
            .join(component, "label").select("node", "component"))


def _ordered_ids(values: DataFrame) -> DataFrame:
    """Distinct non-NULL ``node`` values with a ``long`` ``id`` that increases with the value.

    One range-partitioned sort; ``monotonically_increasing_id`` then numbers the sorted
    partitions in order, so ids compare as the values do. The numbering is checkpointed,
    which fixes it for every later use.
    """
    ordered = values.where(F.col("node").isNotNull()).distinct().orderBy("node")
    return saved(ordered.withColumn("id", F.monotonically_increasing_id()))


def bfs_distances(seeds: DataFrame, edges: DataFrame, max_rounds: int = 10_000, undirected: bool = True,
                  consolidate_every: int = 32) -> DataFrame:
    """Least number of hops from any seed to every reachable node: ``node, distance``.

    Breadth-first search one level per round: the frontier is joined to the edge list
    (split once into hub and other sources, see :class:`_SplitEdges`) and the loop ends when the
    frontier is empty. With ``undirected`` edges (both directions present) a neighbour of
    level d-1 lies on level d-2, d-1 or d, so only the last two levels are removed and a
    round costs the size of the frontier, not of everything reached. Otherwise every
    reached node is removed. Each level is checkpointed; levels are gathered into one
    checkpoint every ``consolidate_every`` rounds to keep the plan small.
    """
    e = _SplitEdges(edges)
    frontier = saved(seeds.select("node").where(F.col("node").isNotNull()).distinct()
                     .withColumn("distance", F.lit(0)))
    done = None           # consolidated earlier levels
    levels = [frontier]   # levels not yet consolidated, last one is the frontier
    previous = None       # level before the frontier
    for depth in range(1, max_rounds + 1):
        if undirected:
            seen = frontier.select("node")
            if previous is not None:
                seen = seen.unionByName(previous.select("node"))
        else:
            seen = _union([done] + levels).select("node")
        nxt = saved(e.join_sources(frontier.select(F.col("node").alias("src")))
                    .select(F.col("dst").alias("node")).distinct()
                    .join(seen, "node", "left_anti")
                    .withColumn("distance", F.lit(depth)))
        if nxt.limit(1).count() == 0:
            break
        previous, frontier = frontier, nxt
        levels.append(nxt)
        if len(levels) >= consolidate_every:
            done = saved(_union([done] + levels))
            levels = []
    return _union([done] + levels).select("node", F.col("distance").cast("int"))


def _union(frames: list) -> DataFrame:
    present = [f for f in frames if f is not None]
    out = present[0]
    for f in present[1:]:
        out = out.unionByName(f)
    return out
