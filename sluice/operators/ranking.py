"""Top-k operators.

Per-group limits use ``row_number`` with a literal ``k`` so Spark inserts a
``WindowGroupLimit`` before the shuffle: each map task forwards at most ``k`` rows per
group, which keeps a huge group (one province, one day) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, partition: list, order: list[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """At most ``k`` rows per ``partition`` group in ``order``; ``rank_col`` numbers them from 1."""
    w = Window.partitionBy(*partition).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))
    return ranked if rank_col else ranked.drop(name)


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of a global order (planned as ``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(n)
