"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import saved


def components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``root``, the same for linked nodes.

    ``links`` has the columns ``a`` and ``b``. In each round every node moves to the first of itself and its neighbours
    in an order drawn anew from a hash, and the links between what is left go on. Whatever its shape, the graph loses a
    good share of its nodes each time, so rounds grow with the logarithm of its size. Only a count reaches the driver.
    """
    links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    steps = []
    while links.count():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(steps)), node).alias("hash"), F.col(node).alias("node"))
        ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.least(order("a"), order("b")).alias("near")),
                                             F.struct(F.col("b").alias("node"), F.least(order("a"), order("b")).alias("near")))))
        step = saved(ends.groupBy("node").agg(F.min("near").alias("near")).select("node", F.col("near.node").alias("near")))
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("near").alias("new_a"))
        right = step.select(F.col("node").alias("b"), F.col("near").alias("new_b"))
        moved = links.join(left, "a").join(right, "b").where("new_a != new_b")
        links = saved(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                      .distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0].select("node", F.col("near").alias("root"))
    for step in steps[1:]:
        after = step.select(F.col("node").alias("root"), F.col("near").alias("further"))
        found = found.join(after, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
    return found
