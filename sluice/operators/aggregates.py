"""Aggregation operators: degree counts, duration histograms and representative rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import ceil_div, ceil_seconds


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_out_degree(edges: DataFrame, src: str, dst: str, weight: str | None = None,
                  group: list[str] | None = None, sources_only: bool = True) -> DataFrame:
    """Outgoing and incoming edge counts for every source node, in one shuffle.

    Each edge is emitted once for its source (``out``) and once for its target (``in``)
    and summed per node; partial aggregation runs before the shuffle, so a node with a
    large share of the edges costs one pre-combined row per map task. Only nodes with
    ``out > 0`` are returned (pure targets have no row), with columns
    ``node, out_count, in_count`` plus any ``group`` keys. NULL sources form no row.
    ``sources_only=False`` keeps pure targets too, for partial counts merged later.
    """
    group = list(group or [])
    w = F.col(weight) if weight else F.lit(1).cast("long")
    sides = F.array(
        F.struct(F.col(src).alias("node"), w.alias("o"), F.lit(0).cast("long").alias("i")),
        F.struct(F.col(dst).alias("node"), F.lit(0).cast("long").alias("o"), w.alias("i")),
    )
    ends = edges.select(*group, F.inline(sides))
    deg = (ends.where(F.col("node").isNotNull())
           .groupBy(*group, "node")
           .agg(F.sum("o").alias("out_count"), F.sum("i").alias("in_count")))
    return deg.where(F.col("out_count") > 0) if sources_only else deg


def ratio_and_total(out_count, in_count) -> tuple[Column, Column]:
    """``ceil(max(in,1)/out)`` and ``out + max(in,1)``: a missing incoming count counts as one."""
    i = F.greatest(_col(in_count), F.lit(1))
    return ceil_div(i, _col(out_count)).cast("long"), (_col(out_count) + i).cast("long")


def duration_buckets(answerdur, edges: tuple[int, int] = (60, 300), prefix: str = "") -> list[Column]:
    """Three conditional counts over durations rounded up to seconds.

    Buckets have inclusive upper edges: ``s <= 60``, ``60 < s <= 300`` and ``s > 300``;
    a NULL duration lands in none.
    """
    s = ceil_seconds(answerdur)
    lo, hi = edges
    return [F.count_if(s <= lo), F.count_if((s > lo) & (s <= hi)), F.count_if(s > hi)]


def first_per_group(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per group with ``values`` taken together from a single row of the group.

    The smallest value tuple is taken (NULLs first), which is repeatable, unlike ``first``.
    """
    agg = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(v) for v in values])).alias("_rep"))
    return agg.select(*keys, *[F.col("_rep")[v].alias(v) for v in values])
