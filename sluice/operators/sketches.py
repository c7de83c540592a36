"""Bounded-memory frequency summaries computed inside Spark tasks.

:func:`heavy_hitters` keeps, per task, a Misra-Gries summary of at most ``k`` counters,
updated one Arrow batch at a time, so a task's memory is bounded by ``k`` plus one batch
whatever the number of distinct values. Summaries are mergeable: summing the per-task
estimates underestimates each true count by at most ``N / (k + 1)`` overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import saved


def _misra_gries(k: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column].dropna()
            total += len(batch)
            if values.empty:
                continue
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                # Subtract the (k+1)-th largest counter from all and drop those left at zero.
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"value": summary.index.astype(object), "est": summary.values.astype("int64"),
                            "rows": [0] * len(summary)})
        yield pd.DataFrame({"value": [None], "est": [0], "rows": [total]})
    return run


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values of ``column`` with frequency at least ``support`` of all rows, in one pass.

    Returns ``value, est`` with ``c - error*N <= est <= c``; every value with count
    ``>= support*N`` is returned and none with count ``< (support - error)*N``.
    NULLs are not counted as values but count in ``N``.
    """
    k = int(1 / error) + 1
    schema = "value string, est long, rows long"
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(_misra_gries(k, column), schema)
    # The merged summaries hold at most k rows per task; the NULL row carries the row total.
    merged = saved(parts.groupBy("value").agg(F.sum("est").alias("est"), F.sum("rows").alias("rows")))
    n = merged.where(F.col("value").isNull()).select("rows").first()
    n = n[0] if n else 0
    return merged.where(F.col("value").isNotNull() & (F.col("est") >= F.lit((support - error) * n))) \
        .select("value", "est")
